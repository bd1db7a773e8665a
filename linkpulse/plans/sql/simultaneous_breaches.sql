-- Counts the congested interfaces at every instant at which one begins, and at every midnight and end.
WITH r AS (
    SELECT lower(regexp_replace(nfc_normalize(baseinfo.owning_entity), '^\s+|\s+$', '', 'g')) AS owner, baseinfo.hostname AS h,
           baseinfo.ifindex AS i, details.eventtime AS e, coalesce(bool_or(details.input_util > 90), false) AS high
    FROM raw_samples
    WHERE baseinfo.hostname IS NOT NULL AND baseinfo.ifindex IS NOT NULL AND details.eventtime IS NOT NULL
    GROUP BY ALL
), s AS (
    SELECT owner, high, e AS a, least(e + 900000, lead(e) OVER (PARTITION BY owner, h, i ORDER BY e)) AS b FROM r
), c AS (
    SELECT owner, a, b FROM s WHERE high
), t AS (
    SELECT owner, a AS t FROM c UNION SELECT owner, b FROM c UNION SELECT owner, b // 86400000 * 86400000 FROM c
    UNION SELECT owner, a // 86400000 * 86400000 FROM c
), g AS (
    SELECT owner, t, t // 86400000 AS d, lead(t, 1, t) OVER (PARTITION BY owner ORDER BY t) AS u FROM t
), n AS (
    SELECT g.owner, g.d, g.t, least(g.u, (g.d + 1) * 86400000) - g.t AS ms, count(*) AS n
    FROM g JOIN c ON g.owner IS NOT DISTINCT FROM c.owner AND c.a <= g.t AND g.t < c.b
    GROUP BY ALL
), p AS (
    SELECT *, max(n) OVER (PARTITION BY owner, d) AS peak FROM n
)
SELECT owner, CAST(make_timestamp(d * 86400000000) AS DATE) AS day, peak, make_timestamp(min(t) * 1000) AS peak_from,
       CAST(sum(ms) AS BIGINT) AS peak_ms
FROM p WHERE n = peak GROUP BY owner, d, peak
