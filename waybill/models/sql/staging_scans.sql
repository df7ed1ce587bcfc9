-- uses: utc_scan_events
-- Leaves out invocation_id, which is new in every run.
SELECT event_id, parcel_id, event_time AS event_ts, event_time::DATE AS event_date, record_time AS record_ts,
    biz_step, disposition, location_gln, read_point, load_id,
    '@data-eng' AS updated_by, 'dwh:staging:staging_scans' AS model_path
FROM utc_scan_events
