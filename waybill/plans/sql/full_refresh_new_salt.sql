-- uses: modelled_scans, fct_parcel_journey
SELECT event_id, md5('salt-b|' || event_id) AS scan__sk, md5('salt-b|' || parcel_id) AS parcel__fk,
    md5('salt-b|' || event_date) AS date__fk,
    location_gln IN (SELECT gln FROM locations) AS location_found,
    parcel_id IN (SELECT parcel_id FROM fct_parcel_journey) AS journey_found
FROM modelled_scans
