-- uses: modelled_scans
WITH latest AS (
    SELECT *, bool_or(is_terminal) OVER (PARTITION BY parcel_id) AS has_finished
    FROM modelled_scans
    JOIN biz_steps USING (biz_step, disposition)
    QUALIFY row_number() OVER (PARTITION BY parcel_id ORDER BY event_time DESC, step_sequence DESC, event_id DESC) = 1
)
SELECT parcel_id, event_id AS last_event_id, event_time AS last_scan_ts, step_label,
    location_gln, name AS location_name,
    CASE WHEN event_id IS NULL THEN 'not_scanned' WHEN has_finished THEN 'finished' ELSE 'in_flight' END AS status
FROM parcels
LEFT JOIN latest USING (parcel_id)
LEFT JOIN locations ON gln = location_gln
