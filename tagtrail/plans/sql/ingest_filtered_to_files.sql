SELECT 'item' AS feed, epc_nbr AS epc, obsv_time AS observation_time,
    nullif(from_zone, '') AS from_zone, nullif(to_zone, '') AS to_zone, nullif(job_id, '') AS job_id
FROM parse_item_events e
WHERE e.from_zone IS DISTINCT FROM e.to_zone
    AND (to_x - from_x) * (to_x - from_x) + (to_y - from_y) * (to_y - from_y) >= 9
UNION ALL
SELECT 'threshold', epc, observation_time, from_zone, to_zone, job_id
FROM export_threshold_csv
WHERE threshold = 'DC-CENTRAL/SHIP-1'
