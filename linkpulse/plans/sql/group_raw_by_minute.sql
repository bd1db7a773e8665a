SELECT printf('year=%d/month=%d/day=%d/hour=%d/minute=%d', year(epoch_ms(details.eventtime)), month(epoch_ms(details.eventtime)), day(epoch_ms(details.eventtime)), hour(epoch_ms(details.eventtime)), minute(epoch_ms(details.eventtime))) AS path,
  CAST(row_number() OVER (PARTITION BY printf('year=%d/month=%d/day=%d/hour=%d/minute=%d', year(epoch_ms(details.eventtime)), month(epoch_ms(details.eventtime)), day(epoch_ms(details.eventtime)), hour(epoch_ms(details.eventtime)), minute(epoch_ms(details.eventtime))) ORDER BY baseinfo.hostname ASC NULLS FIRST, baseinfo.owning_entity ASC NULLS FIRST, baseinfo.ifindex ASC NULLS FIRST, details.eventtime ASC NULLS FIRST, baseinfo.interface_name ASC NULLS FIRST, baseinfo.ifspeed ASC NULLS FIRST, details.input_util ASC NULLS FIRST, details.output_util ASC NULLS FIRST, details.in_errors ASC NULLS FIRST, details.out_errors ASC NULLS FIRST, details.in_discards ASC NULLS FIRST, details.out_discards ASC NULLS FIRST, details.in_octets_rate ASC NULLS FIRST, details.out_octets_rate ASC NULLS FIRST) AS INTEGER) AS pos,
  baseinfo.hostname AS hostname, baseinfo.owning_entity AS owning_entity, baseinfo.ifindex AS ifindex, baseinfo.interface_name AS interface_name, baseinfo.ifspeed AS ifspeed, details.eventtime AS eventtime, details.input_util AS input_util, details.output_util AS output_util, details.in_errors AS in_errors, details.out_errors AS out_errors, details.in_discards AS in_discards, details.out_discards AS out_discards, details.in_octets_rate AS in_octets_rate, details.out_octets_rate AS out_octets_rate
FROM raw_samples
WHERE details.eventtime IS NOT NULL
