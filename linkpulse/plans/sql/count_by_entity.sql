SELECT baseinfo.own_entity AS own_entity, count(*) AS n
FROM interface_summaries
GROUP BY 1
