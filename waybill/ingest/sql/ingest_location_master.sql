-- uses: served_locations
SELECT * EXCLUDE (record_no), true AS restamped FROM served_locations
UNION ALL
SELECT * EXCLUDE (landed_at, load_id), false FROM locations ANTI JOIN served_locations USING (gln)
