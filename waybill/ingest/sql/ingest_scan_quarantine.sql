-- uses: winning_records, feed_cursor, utc_scan_quarantine
WITH loaded AS (
    SELECT row_key AS quarantine_key, violation, feed_offset, event_id, event_time, record_time, payload
    FROM winning_records
    WHERE violation IS NOT NULL AND feed_offset > (SELECT last_offset FROM feed_cursor)
)
SELECT *, true AS from_this_load FROM loaded
UNION ALL
SELECT quarantine_key, violation, feed_offset, event_id, event_time, record_time, payload, false
FROM utc_scan_quarantine ANTI JOIN loaded USING (quarantine_key)
