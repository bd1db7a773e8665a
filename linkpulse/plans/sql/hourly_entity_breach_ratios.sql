WITH t AS (
  SELECT (sampleinfo.eventtime // 3600000 + 1) * 3600 AS hour_end, baseinfo.own_entity AS own_entity,
  CAST(sum(coalesce(sampleinfo.num_samples, 0)) AS BIGINT) AS num_samples,
  CAST(sum(coalesce(basemeasure.ingt50, 0)) AS BIGINT) AS ingt50,
  CAST(sum(coalesce(basemeasure.ingt75, 0)) AS BIGINT) AS ingt75,
  CAST(sum(coalesce(basemeasure.ingt90, 0)) AS BIGINT) AS ingt90,
  CAST(sum(coalesce(basemeasure.outgt50, 0)) AS BIGINT) AS outgt50,
  CAST(sum(coalesce(basemeasure.outgt75, 0)) AS BIGINT) AS outgt75,
  CAST(sum(coalesce(basemeasure.outgt90, 0)) AS BIGINT) AS outgt90
  FROM interface_summaries
  WHERE sampleinfo.eventtime IS NOT NULL
  GROUP BY 1, 2
)
SELECT hour_end, own_entity, CASE WHEN num_samples = 0 THEN NULL ELSE CAST(ingt50 AS DOUBLE) / num_samples END AS ratio50, CASE WHEN num_samples = 0 THEN NULL ELSE CAST(ingt75 AS DOUBLE) / num_samples END AS ratio75, CASE WHEN num_samples = 0 THEN NULL ELSE CAST(ingt90 AS DOUBLE) / num_samples END AS ratio90
FROM t WHERE ingt50 > 0
