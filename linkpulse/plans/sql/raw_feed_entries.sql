SELECT archive, entry, n_bytes, text FROM export_entries WHERE contains(entry, 'pi_ifutil_raw')
