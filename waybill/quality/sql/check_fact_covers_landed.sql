-- uses: modelled_scans, routinely_built_scans
SELECT event_id, event_date, landed_at::DATE AS landing_date
FROM modelled_scans ANTI JOIN routinely_built_scans USING (event_id)
