WITH raw_lines AS (
  SELECT topic, "partition", "offset", CAST(i - 1 AS INTEGER) AS line, arr[i] AS value
  FROM (SELECT topic, "partition", "offset", string_split(rtrim(value, chr(10)), chr(10)) AS arr
        FROM feed_messages WHERE topic = 'pi_ifutil_raw' AND value IS NOT NULL) m,
       range(2, len(arr) + 1) r(i)
), raw_parsed AS (
  SELECT f, CASE WHEN value IS NULL THEN 'null' WHEN len(f) < 14 THEN 'short' WHEN NOT ((regexp_full_match(trim(f[4], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+') AND TRY_CAST(trim(f[4], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) IS NOT NULL) AND (regexp_full_match(trim(f[6], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') OR lower(trim(f[6], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) IN ('nan', 'inf', '+inf', '-inf', 'infinity', '+infinity', '-infinity')) AND (regexp_full_match(trim(f[7], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') OR lower(trim(f[7], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) IN ('nan', 'inf', '+inf', '-inf', 'infinity', '+infinity', '-infinity')) AND (regexp_full_match(trim(f[8], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') OR lower(trim(f[8], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) IN ('nan', 'inf', '+inf', '-inf', 'infinity', '+infinity', '-infinity')) AND (regexp_full_match(trim(f[9], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+') AND TRY_CAST(trim(f[9], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS INTEGER) IS NOT NULL) AND (regexp_full_match(trim(f[10], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+') AND TRY_CAST(trim(f[10], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS INTEGER) IS NOT NULL) AND (regexp_full_match(trim(f[11], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+') AND TRY_CAST(trim(f[11], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS INTEGER) IS NOT NULL) AND (regexp_full_match(trim(f[12], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+') AND TRY_CAST(trim(f[12], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS INTEGER) IS NOT NULL) AND (regexp_full_match(trim(f[13], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+') AND TRY_CAST(trim(f[13], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) IS NOT NULL) AND (regexp_full_match(trim(f[14], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+') AND TRY_CAST(trim(f[14], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) IS NOT NULL)) THEN 'bad_number' END AS reason,
    f[1] AS hostname,
    f[2] AS owning_entity,
    f[3] AS ifindex,
    TRY_CAST(trim(f[4], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) AS eventtime,
    f[5] AS interface_name,
    TRY_CAST(trim(f[6], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) AS ifspeed,
    TRY_CAST(trim(f[7], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) AS input_util,
    TRY_CAST(trim(f[8], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) AS output_util,
    TRY_CAST(trim(f[9], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS INTEGER) AS in_errors,
    TRY_CAST(trim(f[10], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS INTEGER) AS out_errors,
    TRY_CAST(trim(f[11], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS INTEGER) AS in_discards,
    TRY_CAST(trim(f[12], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS INTEGER) AS out_discards,
    TRY_CAST(trim(f[13], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) AS in_octets_rate,
    TRY_CAST(trim(f[14], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) AS out_octets_rate
  FROM (SELECT value, string_split(value, '|') AS f FROM raw_lines)
), lines AS (
  SELECT topic, "partition", "offset", CAST(i - 1 AS INTEGER) AS line, arr[i] AS value
  FROM (SELECT topic, "partition", "offset", string_split(rtrim(value, chr(10)), chr(10)) AS arr
        FROM feed_messages WHERE topic = 'pi_ifutil_data' AND value IS NOT NULL) m,
       range(2, len(arr) + 1) r(i)
), parsed AS (
  SELECT topic, "partition", "offset", line, value, f,
    CASE WHEN len(f) < 32 THEN 'short'
         WHEN (CASE WHEN length(regexp_extract(f[4], '^\s*([0-9]{13}|[0-9]{10})\s*$', 1)) = 10 THEN TRY_CAST(regexp_extract(f[4], '^\s*([0-9]{13}|[0-9]{10})\s*$', 1) AS BIGINT) * 1000 ELSE TRY_CAST(regexp_extract(f[4], '^\s*([0-9]{13}|[0-9]{10})\s*$', 1) AS BIGINT) END) IS NULL THEN 'bad_time'
         WHEN NOT ((regexp_full_match(trim(f[5], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+') AND TRY_CAST(trim(f[5], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS INTEGER) IS NOT NULL) AND (regexp_full_match(trim(f[6], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+') AND TRY_CAST(trim(f[6], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS INTEGER) IS NOT NULL) AND (regexp_full_match(trim(f[7], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+') AND TRY_CAST(trim(f[7], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS INTEGER) IS NOT NULL) AND (regexp_full_match(trim(f[8], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+') AND TRY_CAST(trim(f[8], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS INTEGER) IS NOT NULL) AND (regexp_full_match(trim(f[9], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+') AND TRY_CAST(trim(f[9], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS INTEGER) IS NOT NULL) AND (regexp_full_match(trim(f[10], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+') AND TRY_CAST(trim(f[10], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS INTEGER) IS NOT NULL) AND (regexp_full_match(trim(f[11], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+') AND TRY_CAST(trim(f[11], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS INTEGER) IS NOT NULL) AND (regexp_full_match(trim(f[12], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') OR lower(trim(f[12], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) IN ('nan', 'inf', '+inf', '-inf', 'infinity', '+infinity', '-infinity')) AND (regexp_full_match(trim(f[13], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') OR lower(trim(f[13], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) IN ('nan', 'inf', '+inf', '-inf', 'infinity', '+infinity', '-infinity')) AND (regexp_full_match(trim(f[14], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') OR lower(trim(f[14], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) IN ('nan', 'inf', '+inf', '-inf', 'infinity', '+infinity', '-infinity')) AND (regexp_full_match(trim(f[15], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') OR lower(trim(f[15], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) IN ('nan', 'inf', '+inf', '-inf', 'infinity', '+infinity', '-infinity')) AND (regexp_full_match(trim(f[16], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') OR lower(trim(f[16], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) IN ('nan', 'inf', '+inf', '-inf', 'infinity', '+infinity', '-infinity')) AND (regexp_full_match(trim(f[17], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') OR lower(trim(f[17], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) IN ('nan', 'inf', '+inf', '-inf', 'infinity', '+infinity', '-infinity')) AND (regexp_full_match(trim(f[18], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') OR lower(trim(f[18], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) IN ('nan', 'inf', '+inf', '-inf', 'infinity', '+infinity', '-infinity')) AND (regexp_full_match(trim(f[19], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') OR lower(trim(f[19], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) IN ('nan', 'inf', '+inf', '-inf', 'infinity', '+infinity', '-infinity')) AND (regexp_full_match(trim(f[20], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') OR lower(trim(f[20], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) IN ('nan', 'inf', '+inf', '-inf', 'infinity', '+infinity', '-infinity')) AND (regexp_full_match(trim(f[21], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') OR lower(trim(f[21], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) IN ('nan', 'inf', '+inf', '-inf', 'infinity', '+infinity', '-infinity')) AND (regexp_full_match(trim(f[22], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') OR lower(trim(f[22], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) IN ('nan', 'inf', '+inf', '-inf', 'infinity', '+infinity', '-infinity')) AND (regexp_full_match(trim(f[23], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') OR lower(trim(f[23], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) IN ('nan', 'inf', '+inf', '-inf', 'infinity', '+infinity', '-infinity')) AND (regexp_full_match(trim(f[24], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') OR lower(trim(f[24], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) IN ('nan', 'inf', '+inf', '-inf', 'infinity', '+infinity', '-infinity')) AND (regexp_full_match(trim(f[25], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') OR lower(trim(f[25], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) IN ('nan', 'inf', '+inf', '-inf', 'infinity', '+infinity', '-infinity')) AND (regexp_full_match(trim(f[26], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') OR lower(trim(f[26], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) IN ('nan', 'inf', '+inf', '-inf', 'infinity', '+infinity', '-infinity')) AND (regexp_full_match(trim(f[27], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') OR lower(trim(f[27], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) IN ('nan', 'inf', '+inf', '-inf', 'infinity', '+infinity', '-infinity')) AND (regexp_full_match(trim(f[28], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') OR lower(trim(f[28], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) IN ('nan', 'inf', '+inf', '-inf', 'infinity', '+infinity', '-infinity')) AND (regexp_full_match(trim(f[29], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') OR lower(trim(f[29], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) IN ('nan', 'inf', '+inf', '-inf', 'infinity', '+infinity', '-infinity')) AND (regexp_full_match(trim(f[30], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') OR lower(trim(f[30], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) IN ('nan', 'inf', '+inf', '-inf', 'infinity', '+infinity', '-infinity')) AND (regexp_full_match(trim(f[31], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') OR lower(trim(f[31], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) IN ('nan', 'inf', '+inf', '-inf', 'infinity', '+infinity', '-infinity')) AND (regexp_full_match(trim(f[32], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') OR lower(trim(f[32], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) IN ('nan', 'inf', '+inf', '-inf', 'infinity', '+infinity', '-infinity'))) THEN 'bad_number' END AS reason,
    f[1] AS src_id,
    f[2] AS own_entity,
    f[3] AS ifindex,
    CASE WHEN length(regexp_extract(f[4], '^\s*([0-9]{13}|[0-9]{10})\s*$', 1)) = 10 THEN TRY_CAST(regexp_extract(f[4], '^\s*([0-9]{13}|[0-9]{10})\s*$', 1) AS BIGINT) * 1000 ELSE TRY_CAST(regexp_extract(f[4], '^\s*([0-9]{13}|[0-9]{10})\s*$', 1) AS BIGINT) END AS eventtime,
    TRY_CAST(trim(f[5], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS INTEGER) AS num_samples,
    TRY_CAST(trim(f[6], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS INTEGER) AS ingt50,
    TRY_CAST(trim(f[7], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS INTEGER) AS ingt75,
    TRY_CAST(trim(f[8], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS INTEGER) AS ingt90,
    TRY_CAST(trim(f[9], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS INTEGER) AS outgt50,
    TRY_CAST(trim(f[10], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS INTEGER) AS outgt75,
    TRY_CAST(trim(f[11], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS INTEGER) AS outgt90,
    TRY_CAST(trim(f[12], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) AS maxin,
    TRY_CAST(trim(f[13], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) AS maxout,
    TRY_CAST(trim(f[14], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) AS pin,
    TRY_CAST(trim(f[15], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) AS pout,
    TRY_CAST(trim(f[16], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) AS avgin,
    TRY_CAST(trim(f[17], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) AS avgout,
    TRY_CAST(trim(f[18], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) AS maxinerr,
    TRY_CAST(trim(f[19], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) AS maxouterr,
    TRY_CAST(trim(f[20], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) AS maxindis,
    TRY_CAST(trim(f[21], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) AS maxoutdis,
    TRY_CAST(trim(f[22], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) AS avginerr,
    TRY_CAST(trim(f[23], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) AS avgouterr,
    TRY_CAST(trim(f[24], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) AS avgindis,
    TRY_CAST(trim(f[25], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) AS avgoutdis,
    TRY_CAST(trim(f[26], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) AS maxinoctrate,
    TRY_CAST(trim(f[27], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) AS maxoutoctrate,
    TRY_CAST(trim(f[28], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) AS pinoctrate,
    TRY_CAST(trim(f[29], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) AS poutoctrate,
    TRY_CAST(trim(f[30], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) AS avginoctrate,
    TRY_CAST(trim(f[31], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) AS avgoutoctrate,
    TRY_CAST(trim(f[32], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) AS ifspeed
  FROM (SELECT topic, "partition", "offset", line, value, string_split(value, '|') AS f FROM lines)
)
SELECT 'raw' AS feed, printf('year=%d/month=%d/day=%d/hour=%d/minute=%d', year(epoch_ms(eventtime)), month(epoch_ms(eventtime)), day(epoch_ms(eventtime)), hour(epoch_ms(eventtime)), minute(epoch_ms(eventtime))) AS path, count(*) AS n FROM raw_parsed WHERE reason IS NULL GROUP BY 2
UNION ALL
SELECT 'summary' AS feed, printf('year=%d/month=%d/day=%d/hour=%d/minute=%d', year(epoch_ms(eventtime)), month(epoch_ms(eventtime)), day(epoch_ms(eventtime)), hour(epoch_ms(eventtime)), minute(epoch_ms(eventtime))) AS path, count(*) AS n FROM parsed WHERE reason IS NULL GROUP BY 2
