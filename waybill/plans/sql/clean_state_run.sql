-- uses: scorecard_cells, network_kpis, winning_records
-- swaps: current_scans=scans_of_first_load, current_parcels=served_parcels, current_locations=served_locations
SELECT (SELECT count(*) FROM modelled_scans) AS scans_modelled,
    (SELECT count(*) FROM winning_records WHERE violation IS NOT NULL AND feed_offset > 0) AS records_quarantined,
    (SELECT count(*) FROM fct_parcel_journey) AS journeys,
    (SELECT count(*) FROM scorecard_cells) AS scorecard_rows,
    *
FROM network_kpis
