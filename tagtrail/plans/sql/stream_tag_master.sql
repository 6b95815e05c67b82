SELECT * EXCLUDE (source, received_at)
FROM master_candidates
QUALIFY row_number() OVER (PARTITION BY epc_nbr ORDER BY last_obsv_time DESC NULLS LAST, source NULLS FIRST) = 1
