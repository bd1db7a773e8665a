WITH d AS (
    SELECT baseinfo.hostname AS hostname, baseinfo.ifindex AS ifindex, details.eventtime // 86400000 AS x,
           greatest(quantile_disc(details.input_util, 0.95), quantile_disc(details.output_util, 0.95)) AS y
    FROM raw_samples WHERE details.eventtime IS NOT NULL
    GROUP BY ALL
), f AS (
    SELECT hostname, ifindex, count(*) AS n_days, max(x) AS x, regr_slope(y, x) AS slope, avg(y) AS my, avg(x) AS mx
    FROM d WHERE y IS NOT NULL GROUP BY ALL HAVING count(*) >= 3
), g AS (
    SELECT *, CASE WHEN abs(slope) < 1e-9 THEN 0 ELSE slope END AS s, my + s * (x - mx) AS now FROM f
)
SELECT hostname, ifindex, n_days, CAST(make_timestamp(x * 86400000000) AS DATE) AS last_day, round(now, 4) AS load,
       round(s, 4) AS growth_per_day, CASE WHEN now >= 80 THEN 0 WHEN s > 0 THEN (80 - now) / s END AS days_left
FROM g
