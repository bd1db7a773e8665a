WITH texts AS (
  SELECT baseinfo.owning_entity AS text FROM raw_samples WHERE baseinfo.owning_entity IS NOT NULL
  UNION ALL
  SELECT baseinfo.own_entity AS text FROM interface_summaries WHERE baseinfo.own_entity IS NOT NULL
), per_text AS (
  SELECT text, count(*) AS n, lower(trim(nfc_normalize(text), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS normalized FROM texts GROUP BY text
)
SELECT normalized, list_sort(list(text)) AS spellings, CAST(sum(n) AS BIGINT) AS n_rows
FROM per_text
GROUP BY normalized
HAVING count(*) >= 2
