SELECT baseinfo.hostname AS hostname, baseinfo.ifindex AS ifindex, CAST(to_timestamp((details.eventtime // 3600000) * 3600) AS TIMESTAMP) AS hour_start,
  CAST(sum(coalesce(details.in_errors, 0)) AS BIGINT) AS in_errors,
  CAST(sum(coalesce(details.out_errors, 0)) AS BIGINT) AS out_errors,
  CAST(sum(coalesce(details.in_discards, 0)) AS BIGINT) AS in_discards,
  CAST(sum(coalesce(details.out_discards, 0)) AS BIGINT) AS out_discards
FROM raw_samples
WHERE details.eventtime IS NOT NULL
GROUP BY 1, 2, 3
