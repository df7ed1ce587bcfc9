-- Leaves out invocation_id, which is new in every run.
SELECT gln AS location_gln, name AS location_name, location_type, city, country, load_id,
    '@data-eng' AS updated_by, 'dwh:staging:staging_locations' AS model_path
FROM locations
