WITH raw AS (
    SELECT baseinfo.hostname AS hostname, baseinfo.ifindex AS ifindex, details.eventtime // 3600000 AS h, count(*) AS n,
           count(*) FILTER (details.input_util > 50) AS i50, count(*) FILTER (details.input_util > 75) AS i75,
           count(*) FILTER (details.input_util > 90) AS i90, count(*) FILTER (details.output_util > 50) AS o50,
           count(*) FILTER (details.output_util > 75) AS o75, count(*) FILTER (details.output_util > 90) AS o90,
           max(details.input_util) AS mi, max(details.output_util) AS mo
    FROM (SELECT DISTINCT * FROM raw_samples)
    WHERE baseinfo.hostname IS NOT NULL AND baseinfo.ifindex IS NOT NULL AND details.eventtime IS NOT NULL
    GROUP BY ALL
), rep AS (
    SELECT hostname, ifindex, eventtime // 3600000 AS h, coalesce(sum(num_samples), 0) AS n,
           coalesce(sum(ingt50), 0) AS i50, coalesce(sum(ingt75), 0) AS i75, coalesce(sum(ingt90), 0) AS i90,
           coalesce(sum(outgt50), 0) AS o50, coalesce(sum(outgt75), 0) AS o75, coalesce(sum(outgt90), 0) AS o90,
           max(maxin) AS mi, max(maxout) AS mo
    FROM (SELECT DISTINCT * FROM host_summaries)
    JOIN (SELECT DISTINCT src_id, hostname FROM source_hosts) USING (src_id)
    WHERE hostname IS NOT NULL AND ifindex IS NOT NULL AND eventtime IS NOT NULL
    GROUP BY ALL
)
SELECT hostname, ifindex, make_timestamp(h * 3600000000) AS hour_start, raw.n::BIGINT AS raw_n, rep.n::BIGINT AS reported_n,
       raw.mi AS raw_maxin, rep.mi AS reported_maxin, raw.mo AS raw_maxout, rep.mo AS reported_maxout,
       (raw.n, raw.i50, raw.i75, raw.i90, raw.o50, raw.o75, raw.o90)
           IS DISTINCT FROM (rep.n, rep.i50, rep.i75, rep.i90, rep.o50, rep.o75, rep.o90) AS counts_differ,
       raw.mi IS DISTINCT FROM rep.mi OR raw.mo IS DISTINCT FROM rep.mo AS maxima_differ
FROM raw FULL JOIN rep USING (hostname, ifindex, h)
