-- uses: served_parcels, utc_parcels
SELECT * EXCLUDE (record_no), true AS restamped FROM served_parcels
UNION ALL
SELECT * EXCLUDE (landed_at, load_id), false FROM utc_parcels ANTI JOIN served_parcels USING (parcel_id)
