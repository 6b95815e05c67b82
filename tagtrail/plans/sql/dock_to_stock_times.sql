WITH arrivals AS (
    SELECT epc_nbr, observation_time AS arrived_at, threshold,
        lead(observation_time) OVER (PARTITION BY epc_nbr ORDER BY observation_time) AS next_at
    FROM threshold_hist
    WHERE to_zone = 'IN'
)
SELECT a.epc_nbr, arrived_at, threshold, min(obsv_time) AS stocked_at, first(to_fac ORDER BY obsv_time) AS facility,
    epoch_us(stocked_at) - epoch_us(arrived_at) AS wait_us
FROM arrivals a LEFT JOIN (SELECT * FROM item_event_hist WHERE to_zone = 'STOCKROOM') e
    ON e.epc_nbr = a.epc_nbr AND obsv_time >= arrived_at AND obsv_time < coalesce(next_at, 'infinity')
GROUP BY a.epc_nbr, arrived_at, threshold
