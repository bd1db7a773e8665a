SELECT archive, entry, CAST(i - 1 AS INTEGER) AS pos, arr[i] AS value
FROM (SELECT archive, entry, string_split(rtrim(text, chr(10)), chr(10)) AS arr
      FROM export_entries WHERE contains(entry, 'pi_ifutil_raw')) e,
     range(2, least(len(arr), 8999) + 1) r(i)
