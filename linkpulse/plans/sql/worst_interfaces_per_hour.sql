WITH t AS (
  SELECT (sampleinfo.eventtime // 3600000 + 1) * 3600 AS hour_end, baseinfo.src_id AS src_id, baseinfo.own_entity AS own_entity, baseinfo.ifindex AS ifindex,
    sum(coalesce(sampleinfo.num_samples, 0)) AS t, sum(coalesce(basemeasure.ingt50, 0)) AS i
  FROM interface_summaries
  WHERE sampleinfo.eventtime IS NOT NULL
  GROUP BY 1, 2, 3, 4
), r AS (
  SELECT hour_end, src_id, own_entity, ifindex, CAST(i AS DOUBLE) / t AS ratio50,
    row_number() OVER (PARTITION BY hour_end ORDER BY CAST(i AS DOUBLE) / t DESC,
      src_id ASC NULLS FIRST, own_entity ASC NULLS FIRST, ifindex ASC NULLS FIRST) AS rank
  FROM t WHERE t > 0
)
SELECT hour_end, CAST(rank AS INTEGER) AS rank, src_id, own_entity, ifindex, ratio50 FROM r WHERE rank <= 5
