SELECT quarantine_key AS stored_key, feed_offset, payload FROM scan_quarantine
