-- uses: scorecard_cells
SELECT unnest([1, 2]) AS version_no, *
FROM (
    SELECT date_trunc('month', delivered_date)::DATE AS delivered_month, count(*) AS row_count,
        count(DISTINCT destination_gln) AS destinations,
        sum(parcels_delivered)::BIGINT AS parcels_delivered, sum(parcels_on_time)::BIGINT AS parcels_on_time
    FROM scorecard_cells
    GROUP BY 1
)
