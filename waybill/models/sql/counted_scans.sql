-- uses: modelled_scans, current_locations
-- The scans that count towards a journey.
SELECT s.*, b.step_category, l.location_type = 'hub' AS at_hub
FROM modelled_scans AS s
JOIN biz_steps AS b USING (biz_step, disposition)
JOIN current_locations AS l ON l.gln = s.location_gln
