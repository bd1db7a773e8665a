SELECT topic, count(*) AS n_messages, count(*) FILTER (WHERE value IS NULL) AS n_null,
  CAST(coalesce(sum(strlen(value)), 0) AS BIGINT) AS n_bytes,
  CAST(min(ts) AS TIMESTAMP) AS first_ts, CAST(max(ts) AS TIMESTAMP) AS last_ts
FROM feed_messages
GROUP BY topic
