WITH cpu AS (
  SELECT DISTINCT sample_id, resource_id, group_id, ts, value
  FROM meter_samples
  WHERE meter_name = 'cpu_util' AND value IS NOT NULL AND group_id IS NOT NULL
), w AS (
  SELECT group_id, (epoch_us(ts) // 1000 // 60000) * 60000 AS w, avg(value) AS avg_cpu_util, count(*) AS n_samples
  FROM cpu GROUP BY 1, 2
)
SELECT group_id, CAST(to_timestamp(w / 1000) AS TIMESTAMP) AS window_start,
  CAST(to_timestamp((w + 60000) / 1000) AS TIMESTAMP) AS window_end, avg_cpu_util, n_samples
FROM w WHERE avg_cpu_util > 50
