-- uses: modelled_scans
WITH states AS (
    SELECT *, if(disposition = 'returned', 'returned', biz_step) AS state
    FROM modelled_scans
    JOIN biz_steps USING (biz_step, disposition)
), moves AS (
    SELECT parcel_id, state AS to_state,
        lag(state, 1, 'start') OVER (PARTITION BY parcel_id ORDER BY event_time, step_sequence, event_id) AS from_state
    FROM states
)
SELECT from_state, to_state, count(*) AS transitions, count(DISTINCT parcel_id) AS parcel_count,
    from_state || '>' || to_state IN (
        'start>commissioning', 'commissioning>receiving', 'receiving>departing', 'departing>arriving',
        'arriving>departing', 'arriving>shipping', 'shipping>delivering', 'shipping>holding', 'shipping>returned',
        'holding>shipping', 'holding>returned'
    ) AS is_allowed
FROM moves
GROUP BY from_state, to_state
