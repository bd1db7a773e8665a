-- Inbound breach ratios per owner between 2026-03-02 22:30 and 2026-03-04 06:15 UTC.
WITH t AS (
    SELECT baseinfo.own_entity AS own_entity,
           CAST(sum(coalesce(sampleinfo.num_samples, 0)) AS BIGINT) AS num_samples,
           sum(coalesce(basemeasure.ingt50, 0)) AS i50,
           sum(coalesce(basemeasure.ingt75, 0)) AS i75,
           sum(coalesce(basemeasure.ingt90, 0)) AS i90
    FROM interface_summaries
    WHERE sampleinfo.eventtime >= epoch_ms(TIMESTAMP '2026-03-02 22:30:00')
      AND sampleinfo.eventtime < epoch_ms(TIMESTAMP '2026-03-04 06:15:00')
    GROUP BY 1
)
SELECT own_entity, num_samples,
       CAST(i50 AS DOUBLE) / nullif(num_samples, 0) AS ratio50,
       CAST(i75 AS DOUBLE) / nullif(num_samples, 0) AS ratio75,
       CAST(i90 AS DOUBLE) / nullif(num_samples, 0) AS ratio90
FROM t WHERE i50 > 0
