WITH h AS (
  SELECT baseinfo.hostname AS hostname, count(*) AS n FROM raw_samples GROUP BY 1
), r AS (
  SELECT hostname, n, row_number() OVER (ORDER BY n DESC, hostname ASC NULLS FIRST) AS rank FROM h
)
SELECT CAST(rank AS INTEGER) AS rank, hostname, n FROM r WHERE rank <= 20
