SELECT topic, "partition", "offset", key, value
FROM feed_messages
WHERE topic IN ('pi_ifutil_raw_bkp', 'pi_ifutil_data')
