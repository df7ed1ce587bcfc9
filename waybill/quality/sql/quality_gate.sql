-- uses: check_lost_parcels, check_journey_scan_counts, check_milestone_order, check_id_not_recoverable
-- uses: check_fact_covers_landed, check_scanned_parcels_have_journeys, check_scorecard_bounds
-- uses: check_quarantine_rate, check_raw_coverage
SELECT *, failures = 0 AS passed, max(failures) OVER () = 0 AS may_publish
FROM (
    SELECT 'check_lost_parcels' AS check_name, count(*) AS failures FROM check_lost_parcels
    UNION ALL SELECT 'check_journey_scan_counts', count(*) FROM check_journey_scan_counts
    UNION ALL SELECT 'check_milestone_order', count(*) FROM check_milestone_order
    UNION ALL SELECT 'check_id_not_recoverable', count(*) FROM check_id_not_recoverable
    UNION ALL SELECT 'check_fact_covers_landed', count(*) FROM check_fact_covers_landed
    UNION ALL SELECT 'check_scanned_parcels_have_journeys', count(*) FROM check_scanned_parcels_have_journeys
    UNION ALL SELECT 'check_scorecard_bounds', count(*) FROM check_scorecard_bounds
    UNION ALL SELECT 'check_quarantine_rate', count(*) FROM check_quarantine_rate WHERE fails_build
    UNION ALL SELECT 'check_raw_coverage', count(*) FROM check_raw_coverage WHERE scenario = 'current' AND NOT passed
)
