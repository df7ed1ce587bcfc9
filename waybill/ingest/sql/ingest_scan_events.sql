-- uses: winning_records, feed_cursor, utc_scan_events
WITH loaded AS (
    SELECT * FROM winning_records WHERE violation IS NULL AND feed_offset > (SELECT last_offset FROM feed_cursor)
)
SELECT event_id, feed_offset, parcel_id, event_time, record_time, biz_step, disposition, location_gln, read_point,
    if(event_id IN (SELECT event_id FROM scan_events), 'updated', 'inserted') AS change
FROM loaded
UNION ALL
SELECT event_id, feed_offset, parcel_id, event_time, record_time, biz_step, disposition, location_gln, read_point,
    'kept'
FROM utc_scan_events ANTI JOIN loaded USING (event_id)
