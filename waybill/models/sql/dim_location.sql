SELECT md5('salt-a|' || gln) AS location__sk, gln AS location_gln, name AS location_name,
    location_type, city, country, location_type = 'hub' AS is_hub
FROM locations
