-- uses: scorecard_cells
-- Rates that are means of flags cannot leave their bounds, so only the attempts can be at fault.
SELECT delivered_date, destination_gln, destination_location_name, service_level,
    parcels_delivered, parcels_on_time, delivery_attempts, on_time_rate
FROM scorecard_cells
WHERE delivery_attempts < parcels_delivered
