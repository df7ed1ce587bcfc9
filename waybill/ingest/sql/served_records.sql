SELECT DISTINCT feed_offset, payload FROM scan_feed
