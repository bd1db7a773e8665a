SELECT value, count(*) AS copies, CAST(min(ts) AS TIMESTAMP) AS first_ts, CAST(max(ts) AS TIMESTAMP) AS last_ts
FROM feed_messages
WHERE topic = 'pi_ifutil_raw_bkp' AND value IS NOT NULL
GROUP BY value
HAVING count(*) >= 2
