-- uses: modelled_scans
SELECT lookback::INT AS lookback_days, count(event_id) AS scans_missed, count(DISTINCT parcel_id) AS parcels_affected,
    count(DISTINCT event_date) AS days_to_backfill,
    1 - scans_missed / (SELECT nullif(count(*), 0) FROM modelled_scans) AS covered_share
FROM range(31) AS options (lookback)
LEFT JOIN modelled_scans ON landed_at::DATE - event_date > lookback
GROUP BY lookback
