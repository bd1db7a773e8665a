SELECT baseinfo.own_entity AS own_entity, count(*) FILTER (WHERE basemeasure.ingt50 = 1) AS n
FROM interface_summaries
GROUP BY 1
HAVING count(*) FILTER (WHERE basemeasure.ingt50 = 1) > 0
