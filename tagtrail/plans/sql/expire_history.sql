SELECT *
FROM (
    SELECT 'item' AS feed, epc_nbr, obsv_time AS event_time, from_zone, to_zone, job_id FROM item_event_hist
    UNION ALL
    SELECT 'threshold', epc_nbr, observation_time, from_zone, to_zone, job_id FROM threshold_hist
)
WHERE event_time >= TIMESTAMPTZ '2025-03-14 23:58:00Z'
