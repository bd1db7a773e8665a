WITH r AS (
    SELECT baseinfo.hostname AS hostname, baseinfo.ifindex AS ifindex, details.eventtime AS eventtime, details.input_util AS input_util,
           details.eventtime // 3600000 % 24 AS hour
    FROM (SELECT DISTINCT * FROM raw_samples)
    WHERE baseinfo.hostname IS NOT NULL AND baseinfo.ifindex IS NOT NULL AND details.eventtime IS NOT NULL AND details.input_util IS NOT NULL
), u AS (
    SELECT *, median(input_util) OVER g AS usual, count(*) OVER g AS n FROM r WINDOW g AS (PARTITION BY hostname, ifindex, hour)
), s AS (
    SELECT *, greatest(median(abs(input_util - usual)) OVER (PARTITION BY hostname, ifindex, hour), 1) AS spread FROM u
)
SELECT hostname, ifindex, eventtime, input_util, usual, 0.6745::DOUBLE * (input_util - usual) / spread AS score
FROM s WHERE n >= 5 AND abs(0.6745::DOUBLE * (input_util - usual) / spread) > 3.5
