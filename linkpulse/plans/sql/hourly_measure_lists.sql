SELECT (sampleinfo.eventtime // 3600000 + 1) * 3600 AS hour_end,
  list_sort(list({'own_entity': baseinfo.own_entity, 'ingt50': basemeasure.ingt50, 'ingt75': basemeasure.ingt75, 'ingt90': basemeasure.ingt90, 'outgt50': basemeasure.outgt50, 'outgt75': basemeasure.outgt75, 'outgt90': basemeasure.outgt90})) AS measures
FROM interface_summaries
WHERE sampleinfo.eventtime IS NOT NULL
GROUP BY 1
