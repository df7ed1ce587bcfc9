-- Each site's newest valid record.
SELECT * FROM location_feed
WHERE gln <> '' AND name <> '' AND location_type <> ''
QUALIFY row_number() OVER (PARTITION BY gln ORDER BY record_no DESC) = 1
