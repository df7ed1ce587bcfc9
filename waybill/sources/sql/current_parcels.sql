-- uses: utc_parcels
SELECT * FROM utc_parcels
