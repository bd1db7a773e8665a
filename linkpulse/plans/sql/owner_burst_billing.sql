WITH rows AS (
    SELECT lower(regexp_replace(nfc_normalize(baseinfo.owning_entity), '^\s+|\s+$', '', 'g')) AS owner, baseinfo.hostname AS h,
           baseinfo.ifindex AS i, details.eventtime // 300000 AS slot, details.in_octets_rate AS a, details.out_octets_rate AS b
    FROM (SELECT DISTINCT * FROM raw_samples)
    WHERE details.eventtime IS NOT NULL
), slots AS (
    SELECT owner, slot, sum(a) AS a, sum(b) AS b
    FROM (SELECT owner, h, i, slot, avg(a) AS a, avg(b) AS b FROM rows GROUP BY ALL)
    GROUP BY ALL
), lists AS (
    SELECT owner, list_sort(list(a) FILTER (a IS NOT NULL)) AS a, list_sort(list(b) FILTER (b IS NOT NULL)) AS b
    FROM slots
    GROUP BY ALL
), p AS (
    SELECT owner, a[(19 * len(a) + 19) // 20] AS in_p95, b[(19 * len(b) + 19) // 20] AS out_p95
    FROM lists
)
SELECT owner, in_p95, out_p95, 8 * greatest(in_p95, out_p95) AS billed_bits_per_s
FROM p
