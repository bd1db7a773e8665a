SELECT regexp_replace(regexp_extract(entry, '[^/]*$'), '\.csv|_[0-9]+_[0-9]+', '', 'g') AS feed, count(*) AS n_files, CAST(sum(n_bytes) AS BIGINT) AS n_bytes,
  CAST(sum(len(string_split(rtrim(text, chr(10)), chr(10))) - 1) AS BIGINT) AS n_records
FROM export_entries
GROUP BY 1
