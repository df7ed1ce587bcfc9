-- uses: utc_scan_events
SELECT max(landed_at)::DATE AS run_day FROM utc_scan_events
