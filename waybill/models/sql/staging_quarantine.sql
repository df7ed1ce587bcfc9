-- uses: utc_scan_quarantine
-- Leaves out invocation_id, which is new in every run.
SELECT quarantine_key, event_id, event_time AS event_ts, violation, payload, load_id,
    '@data-eng' AS updated_by, 'dwh:staging:staging_quarantine' AS model_path
FROM utc_scan_quarantine
