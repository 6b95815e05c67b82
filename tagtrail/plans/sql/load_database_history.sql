SELECT feed, epc_nbr, event_time, job_id, from_zone, to_zone, to_x, to_y, threshold, confidence
FROM (
    SELECT 'item' AS feed, obsv_time AS event_time, * FROM parse_item_events
    UNION ALL BY NAME
    SELECT 'threshold' AS feed, observation_time AS event_time, * FROM parse_threshold_events
)
QUALIFY row_number() OVER (PARTITION BY feed, epc_nbr, event_time ORDER BY received_at, msg_id) = 1
