SELECT archive, entry, regexp_replace(regexp_extract(entry, '[^/]*$'), '\.csv|_[0-9]+_[0-9]+', '', 'g') AS file_topic, regexp_replace(regexp_extract(entry, '[^/]*$'), '\.csv|_[0-9]+_[0-9]+', '', 'g') || '_bkp' AS line_topic FROM export_entries
