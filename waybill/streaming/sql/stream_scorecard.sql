-- uses: scorecard_cells
SELECT delivered_date, destination_gln, service_level,
    parcels_delivered, parcels_on_time, parcels_first_attempt, on_time_rate
FROM scorecard_cells
