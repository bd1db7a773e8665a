-- Daily peak and 95th percentile utilization per interface with the change from the previous calendar day.
WITH d AS (
    SELECT baseinfo.hostname AS hostname, baseinfo.ifindex AS ifindex,
           CAST(make_timestamp(details.eventtime * 1000) AS DATE) AS day,
           max(details.input_util) AS peak_in,
           list_sort(list(details.input_util) FILTER (details.input_util IS NOT NULL))[(19 * count(details.input_util) + 19) // 20] AS p95_in,
           max(details.output_util) AS peak_out,
           list_sort(list(details.output_util) FILTER (details.output_util IS NOT NULL))[(19 * count(details.output_util) + 19) // 20] AS p95_out
    FROM raw_samples WHERE details.eventtime IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT a.hostname, a.ifindex, a.day, a.peak_in, a.p95_in, a.peak_out, a.p95_out,
       a.peak_in - b.peak_in AS peak_in_change, a.p95_in - b.p95_in AS p95_in_change,
       a.peak_out - b.peak_out AS peak_out_change, a.p95_out - b.p95_out AS p95_out_change
FROM d a LEFT JOIN d b
  ON a.hostname IS NOT DISTINCT FROM b.hostname AND a.ifindex IS NOT DISTINCT FROM b.ifindex AND b.day = a.day - 1
