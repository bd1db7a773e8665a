SELECT printf('year=%d/month=%d/day=%d/hour=%d/minute=%d', year(epoch_ms(sampleinfo.eventtime)), month(epoch_ms(sampleinfo.eventtime)), day(epoch_ms(sampleinfo.eventtime)), hour(epoch_ms(sampleinfo.eventtime)), minute(epoch_ms(sampleinfo.eventtime))) AS path,
  list_sort(list({'src_id': baseinfo.src_id, 'own_entity': baseinfo.own_entity, 'ifindex': baseinfo.ifindex, 'ifspeed': baseinfo.ifspeed, 'eventtime': sampleinfo.eventtime, 'num_samples': sampleinfo.num_samples, 'ingt50': basemeasure.ingt50, 'ingt75': basemeasure.ingt75, 'ingt90': basemeasure.ingt90, 'outgt50': basemeasure.outgt50, 'outgt75': basemeasure.outgt75, 'outgt90': basemeasure.outgt90})) AS records
FROM interface_summaries
WHERE sampleinfo.eventtime IS NOT NULL
GROUP BY 1
