-- uses: utc_scan_events
-- The scans that the models are built from. Jobs that load or lose scans first swap this out.
SELECT * FROM utc_scan_events
