WITH t AS (
    SELECT DISTINCT baseinfo.hostname AS hostname, baseinfo.ifindex AS ifindex, details.eventtime AS e
    FROM raw_samples
    WHERE baseinfo.hostname IS NOT NULL AND baseinfo.ifindex IS NOT NULL AND details.eventtime IS NOT NULL
), n AS (
    SELECT *, lead(e) OVER (PARTITION BY hostname, ifindex ORDER BY e) AS later, (SELECT max(e) FROM t) AS latest
    FROM t
)
SELECT hostname, ifindex, make_timestamp(e * 1000) AS silent_from, make_timestamp(later * 1000) AS silent_to,
       coalesce(later, latest) - e AS silent_ms
FROM n
WHERE coalesce(later, latest) - e > 7200000
