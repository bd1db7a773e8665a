SELECT (sampleinfo.eventtime // 3600000 + 1) * 3600 AS hour_end, baseinfo.src_id AS src_id, baseinfo.own_entity AS own_entity,
  baseinfo.ifindex AS ifindex, count(DISTINCT baseinfo.ifspeed) AS n_speeds,
  min(baseinfo.ifspeed) AS min_speed, max(baseinfo.ifspeed) AS max_speed
FROM interface_summaries
WHERE sampleinfo.eventtime IS NOT NULL
GROUP BY 1, 2, 3, 4
HAVING count(DISTINCT baseinfo.ifspeed) >= 2
