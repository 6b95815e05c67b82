SELECT epc_nbr, visit_no, facility, zone_name, min(obsv_time) AS entered_at,
    lead(min(obsv_time)) OVER (PARTITION BY epc_nbr ORDER BY visit_no) AS left_at, count(*) AS read_count
FROM placed_reads
GROUP BY epc_nbr, visit_no, facility, zone_name
