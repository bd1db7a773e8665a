WITH r AS (
    SELECT baseinfo.hostname AS hostname, baseinfo.ifindex AS ifindex, details.eventtime AS e, details.input_util AS u
    FROM (SELECT DISTINCT * FROM raw_samples)
    WHERE baseinfo.hostname IS NOT NULL AND baseinfo.ifindex IS NOT NULL AND details.eventtime IS NOT NULL AND details.input_util IS NOT NULL
), w AS (
    SELECT *, avg(CAST(u AS DECIMAL(18, 6))) OVER b AS x, count(*) OVER b AS nx, avg(CAST(u AS DECIMAL(18, 6))) OVER a AS y, count(*) OVER a AS ny,
           min(e) OVER (PARTITION BY hostname, ifindex) AS lo, max(e) OVER (PARTITION BY hostname, ifindex) AS hi
    FROM r
    WINDOW b AS (PARTITION BY hostname, ifindex ORDER BY e RANGE BETWEEN 86400000 PRECEDING AND 1 PRECEDING),
           a AS (PARTITION BY hostname, ifindex ORDER BY e RANGE BETWEEN CURRENT ROW AND 86399999 FOLLOWING)
), k AS (
    SELECT *, row_number() OVER (PARTITION BY hostname, ifindex ORDER BY round(abs(y - x), 9) DESC, e) AS k
    FROM w WHERE nx >= 20 AND ny >= 20 AND lo <= e - 86400000 AND hi >= e + 86400000
)
SELECT hostname, ifindex, make_timestamp(e * 1000) AS shift_at, x AS level_before, y AS level_after, round(abs(y - x), 9) >= 10 AS shifted
FROM k WHERE k = 1
