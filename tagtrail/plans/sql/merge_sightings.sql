SELECT * FROM stored_sightings QUALIFY row_number() OVER (PARTITION BY epc_nbr, last_obsv_time ORDER BY source) = 1
