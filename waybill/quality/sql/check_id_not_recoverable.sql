-- uses: fct_parcel_scan
SELECT event_id, 'event_id' AS leak, event_id AS offending_value
FROM fct_parcel_scan
WHERE contains(event_id, parcel_id)
UNION ALL
SELECT event_id, 'unsalted_key', parcel__fk FROM fct_parcel_scan WHERE parcel__fk = md5(parcel_id)
