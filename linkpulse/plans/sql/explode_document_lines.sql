WITH lines AS (
  SELECT topic, "partition", "offset", CAST(i - 1 AS INTEGER) AS line, arr[i] AS value
  FROM (SELECT topic, "partition", "offset", string_split(rtrim(value, chr(10)), chr(10)) AS arr
        FROM feed_messages WHERE key = '0.0.0.0' AND value IS NOT NULL) m,
       range(2, len(arr) + 1) r(i)
)
SELECT topic, "partition", "offset", line AS pos, value FROM lines
