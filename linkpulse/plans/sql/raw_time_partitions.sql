SELECT baseinfo.hostname AS hostname, baseinfo.ifindex AS ifindex, details.eventtime AS eventtime,
  year(epoch_ms(details.eventtime)) AS year, month(epoch_ms(details.eventtime)) AS month,
  day(epoch_ms(details.eventtime)) AS day, hour(epoch_ms(details.eventtime)) AS hour,
  minute(epoch_ms(details.eventtime)) AS minute,
  printf('year=%d/month=%d/day=%d/hour=%d/minute=%d', year(epoch_ms(details.eventtime)), month(epoch_ms(details.eventtime)), day(epoch_ms(details.eventtime)), hour(epoch_ms(details.eventtime)), minute(epoch_ms(details.eventtime))) AS path
FROM raw_samples
WHERE details.eventtime IS NOT NULL
