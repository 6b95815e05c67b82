SELECT epc_nbr, upc_nbr, facility, zone_name, last_obsv_time,
    (epoch_us(TIMESTAMPTZ '2025-03-15 00:00:00Z') - epoch_us(last_obsv_time)) // 86400000000 AS days_unseen, item_cost
FROM refresh_tag_master LEFT JOIN item_catalog USING (upc_nbr)
WHERE facility <> 'OUT' AND last_obsv_time < TIMESTAMPTZ '2025-03-08 00:00:00Z'
