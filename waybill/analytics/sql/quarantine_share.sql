-- uses: modelled_scans
SELECT *, records_quarantined / nullif(scans_modelled + records_quarantined, 0) AS quarantined_share
FROM (
    SELECT count(*) AS scans_modelled, (SELECT count(*) FROM scan_quarantine) AS records_quarantined
    FROM modelled_scans
)
