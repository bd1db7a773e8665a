SELECT hostname, CAST(to_timestamp(w / 1000) AS TIMESTAMP) AS window_start,
  CAST(to_timestamp((w + 60000) / 1000) AS TIMESTAMP) AS window_end, value
FROM (
  SELECT baseinfo.hostname AS hostname, (details.eventtime // 60000) * 60000 AS w, avg(details.input_util) AS value
  FROM raw_samples
  WHERE details.eventtime IS NOT NULL
  GROUP BY 1, 2
)
WHERE value > 50
