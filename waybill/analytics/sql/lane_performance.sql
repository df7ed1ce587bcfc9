-- uses: deliveries
SELECT origin_gln, destination_gln, origin.name AS origin_name, destination.name AS destination_name,
    count(*) AS parcels_delivered, avg(is_on_time::INT) AS on_time_rate,
    avg(first_mile_hours) AS avg_first_mile_hours, avg(hub_dwell_hours) AS avg_hub_dwell_hours,
    avg(last_mile_hours) AS avg_last_mile_hours, avg(total_transit_hours) AS avg_transit_hours
FROM deliveries
JOIN locations AS origin ON origin.gln = origin_gln
JOIN locations AS destination ON destination.gln = destination_gln
GROUP BY ALL
