SELECT baseinfo.src_id AS src_id, baseinfo.own_entity AS own_entity, baseinfo.ifindex AS ifindex,
  count(*) AS n_rows,
  CAST(sum(coalesce(basemeasure.ingt50, 0)) AS BIGINT) AS ingt50,
  CAST(sum(coalesce(basemeasure.ingt75, 0)) AS BIGINT) AS ingt75,
  CAST(sum(coalesce(basemeasure.ingt90, 0)) AS BIGINT) AS ingt90,
  CAST(sum(coalesce(basemeasure.outgt50, 0)) AS BIGINT) AS outgt50,
  CAST(sum(coalesce(basemeasure.outgt75, 0)) AS BIGINT) AS outgt75,
  CAST(sum(coalesce(basemeasure.outgt90, 0)) AS BIGINT) AS outgt90
FROM interface_summaries
GROUP BY 1, 2, 3
