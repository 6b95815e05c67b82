SELECT feed, file_id, epc_nbr, event_time, to_zone
FROM (
    SELECT 'item' AS feed, obsv_time AS event_time, *, [tag_id, job_id, from_zone, from_floor, to_zone] AS tie_order
    FROM read_item_xml ANTI JOIN item_event_hist USING (epc_nbr, obsv_time)
    UNION ALL BY NAME
    SELECT 'threshold' AS feed, observation_time AS event_time, *, [from_zone, to_zone] AS tie_order
    FROM read_threshold_xml ANTI JOIN threshold_hist USING (epc_nbr, observation_time)
)
WHERE epc_nbr <> '' AND event_time IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY feed, epc_nbr, event_time ORDER BY file_id, [coalesce('+' || v, '') FOR v IN tie_order]
) = 1
