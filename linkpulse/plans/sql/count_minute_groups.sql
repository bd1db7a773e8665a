SELECT count(DISTINCT printf('year=%d/month=%d/day=%d/hour=%d/minute=%d', year(epoch_ms(details.eventtime)), month(epoch_ms(details.eventtime)), day(epoch_ms(details.eventtime)), hour(epoch_ms(details.eventtime)), minute(epoch_ms(details.eventtime)))) AS n
FROM raw_samples
WHERE details.eventtime IS NOT NULL
