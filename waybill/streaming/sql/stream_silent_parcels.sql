-- uses: utc_scan_events
SELECT parcel_id, event_id, record_time AS silent_since, lead(record_time) OVER history AS resumed_at
FROM utc_scan_events
LEFT JOIN biz_steps USING (biz_step, disposition)
WINDOW history AS (PARTITION BY parcel_id ORDER BY record_time, event_id)
QUALIFY NOT bool_or(is_terminal IS TRUE) OVER history
    AND coalesce(resumed_at, max(record_time) OVER ()) > record_time + INTERVAL 14 DAY
