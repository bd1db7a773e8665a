SELECT baseinfo.hostname AS hostname, baseinfo.ifindex AS ifindex, CAST(to_timestamp((details.eventtime // 3600000) * 3600) AS TIMESTAMP) AS hour_start,
  count(*) AS n_samples,
  count(*) FILTER (WHERE details.input_util > 50) AS ingt50,
  count(*) FILTER (WHERE details.input_util > 75) AS ingt75,
  count(*) FILTER (WHERE details.input_util > 90) AS ingt90,
  count(*) FILTER (WHERE details.output_util > 50) AS outgt50,
  count(*) FILTER (WHERE details.output_util > 75) AS outgt75,
  count(*) FILTER (WHERE details.output_util > 90) AS outgt90,
  max(details.input_util) AS maxin, max(details.output_util) AS maxout,
  avg(details.input_util) AS avgin, avg(details.output_util) AS avgout
FROM raw_samples
WHERE details.eventtime IS NOT NULL
GROUP BY 1, 2, 3
