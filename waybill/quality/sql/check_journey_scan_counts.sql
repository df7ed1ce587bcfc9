-- uses: modelled_scans, fct_parcel_journey
SELECT parcel_id, count(*) AS fact_scan_count, scan_count AS journey_scan_count
FROM modelled_scans
JOIN fct_parcel_journey USING (parcel_id)
GROUP BY parcel_id, scan_count
HAVING count(*) <> scan_count
