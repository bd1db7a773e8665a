SELECT archive, entry, regexp_replace(regexp_extract(entry, '[^/]*$'), '\.csv|_[0-9]+_[0-9]+', '', 'g') AS topic, '0.0.0.0' AS key, text AS value FROM export_entries
