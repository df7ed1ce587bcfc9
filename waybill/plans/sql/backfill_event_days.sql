-- uses: fct_parcel_journey, routinely_built_scans
-- swaps: current_scans=scans_after_backfill
WITH added AS (
    SELECT parcel_id, count(*) AS scans FROM counted_scans ANTI JOIN routinely_built_scans USING (event_id) GROUP BY ALL
)
SELECT parcel_id, scan_count, delivery_attempts, delivered_ts, is_on_time, coalesce(added.scans, 0) AS scans_added
FROM fct_parcel_journey
LEFT JOIN added USING (parcel_id)
