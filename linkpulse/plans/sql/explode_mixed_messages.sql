WITH files AS (
  SELECT topic, "partition", "offset", string_split(rtrim(value, chr(10)), chr(10)) AS arr
  FROM feed_messages WHERE value IS NOT NULL AND contains(value, chr(10))
), file_lines AS (
  SELECT topic, "partition", "offset", CAST(i - 1 AS INTEGER) AS pos, arr[i] AS line
  FROM files, range(2, len(arr) + 1) r(i)
), single AS (
  SELECT topic, "partition", "offset", CAST(0 AS INTEGER) AS pos, value AS line
  FROM feed_messages WHERE value IS NOT NULL AND NOT contains(value, chr(10))
)
SELECT topic, "partition", "offset", pos, string_split(line, '|') AS fields
FROM (SELECT * FROM file_lines UNION ALL SELECT * FROM single)
