SELECT coalesce(nullif(to_fac, ''), 'ABSENT') AS facility, epc_nbr, count(*) AS read_count,
    sum(read_count) OVER (PARTITION BY facility)::BIGINT AS facility_reads
FROM item_event_hist
GROUP BY facility, epc_nbr
QUALIFY read_count * 200 >= facility_reads
