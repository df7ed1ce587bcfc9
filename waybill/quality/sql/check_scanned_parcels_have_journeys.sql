-- uses: modelled_scans, counted_scans
SELECT parcel_id, count(*) AS fact_scan_count
FROM modelled_scans
WHERE parcel_id IN (SELECT parcel_id FROM parcels EXCEPT SELECT parcel_id FROM counted_scans)
GROUP BY parcel_id
