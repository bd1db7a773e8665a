-- Looks every meter of every server up for each alarm start.
WITH changes_of_state AS (
  WITH cpu AS (
    SELECT DISTINCT sample_id, resource_id, group_id, ts, value
    FROM meter_samples
    WHERE meter_name = 'cpu_util' AND value IS NOT NULL AND group_id IS NOT NULL
  ), w AS (
    SELECT group_id, (epoch_us(ts) // 1000 // 60000) * 60000 AS w,
      CASE WHEN avg(value) > 50 THEN 'alarm' ELSE 'ok' END AS state
    FROM cpu GROUP BY 1, 2
  ), span AS (
    SELECT group_id, min(w) AS first_w, max(w) AS last_w FROM w GROUP BY 1
  ), grid AS (
    SELECT s.group_id, g.w
    FROM span s, LATERAL (SELECT unnest(range(s.first_w, s.last_w + 1, 60000)) AS w) g
  ), states AS (
    SELECT grid.group_id, grid.w, coalesce(w.state, 'insufficient_data') AS state
    FROM grid LEFT JOIN w ON grid.group_id = w.group_id AND grid.w = w.w
  ), changes AS (
    SELECT group_id, w, lag(state) OVER (PARTITION BY group_id ORDER BY w) AS previous_state, state FROM states
  )
  SELECT group_id, CAST(to_timestamp(w / 1000) AS TIMESTAMP) AS window_start, previous_state, state
  FROM changes
  WHERE previous_state IS NULL OR previous_state <> state
), asked AS (
  SELECT a.group_id, a.window_start, m.resource_id, m.meter_name, arg_max(m.value, (m.ts, m.value)) AS value
  FROM changes_of_state a JOIN meter_samples m
    ON a.group_id = m.group_id AND m.value IS NOT NULL AND m.ts < a.window_start + INTERVAL 60 SECOND
  WHERE a.state = 'alarm' AND m.meter_name IN ('cpu_util', 'memory.usage', 'network.incoming.bytes.rate',
    'network.outgoing.bytes.rate', 'disk.read.bytes.rate')
  GROUP BY ALL
)
SELECT group_id, window_start, resource_id,
  max(value) FILTER (meter_name = 'cpu_util') AS cpu_util,
  max(value) FILTER (meter_name = 'memory.usage') AS memory_usage,
  max(value) FILTER (meter_name = 'network.incoming.bytes.rate') AS network_in,
  max(value) FILTER (meter_name = 'network.outgoing.bytes.rate') AS network_out,
  max(value) FILTER (meter_name = 'disk.read.bytes.rate') AS disk_read
FROM asked GROUP BY ALL
