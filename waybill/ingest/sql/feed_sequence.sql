SELECT origin, row_key,
    row_number() OVER (ORDER BY record_time NULLS FIRST, event_id NULLS FIRST, origin, row_key) AS sequence_no
FROM (
    SELECT 'landed' AS origin, event_id AS row_key, record_time, event_id FROM scan_events
    UNION ALL
    SELECT 'quarantined', quarantine_key, record_time, event_id FROM scan_quarantine
)
