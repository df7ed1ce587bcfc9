SELECT coalesce(max(feed_offset), 0) AS last_offset
FROM (SELECT feed_offset FROM scan_events UNION ALL SELECT feed_offset FROM scan_quarantine)
