WITH cpu AS (
  SELECT DISTINCT sample_id, resource_id, group_id, ts, value
  FROM meter_samples
  WHERE meter_name = 'cpu_util' AND value IS NOT NULL AND group_id IS NOT NULL
), w AS (
  SELECT group_id, (epoch_us(ts) // 1000 // 60000) * 60000 AS w, avg(value) AS m
  FROM cpu GROUP BY 1, 2
), h AS (
  SELECT group_id, (epoch_us(ts) // 1000 // 3600000) * 3600000 AS h, count(*) AS n_samples,
    avg(value) AS avg_cpu_util, max(value) AS max_cpu_util
  FROM cpu GROUP BY 1, 2
)
SELECT h.group_id, CAST(to_timestamp(h.h / 1000) AS TIMESTAMP) AS hour_start, h.n_samples, h.avg_cpu_util, h.max_cpu_util,
  (SELECT count(*) FROM w WHERE w.group_id = h.group_id AND w.w // 3600000 * 3600000 = h.h AND w.m > 50) AS alarm_windows
FROM h
