-- uses: modelled_scans
SELECT event_date, biz_step, disposition, step_label, step_category, count(*) AS scans,
    count(DISTINCT parcel_id) AS parcel_count, count(DISTINCT location_gln) AS location_count
FROM modelled_scans
LEFT JOIN biz_steps USING (biz_step, disposition)
GROUP BY ALL
