SELECT c.epc_nbr, observation_time AS arrived_at, count(obsv_time) > 0 AS confirmed, min(obsv_time) AS confirmed_at
FROM parse_threshold_events c LEFT JOIN parse_item_events e
    ON e.epc_nbr = c.epc_nbr AND obsv_time BETWEEN observation_time AND observation_time + INTERVAL 120 SECONDS
WHERE c.to_zone = 'IN'
GROUP BY c.epc_nbr, observation_time
