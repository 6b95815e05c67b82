SELECT * FROM threshold_hist QUALIFY observation_time = max(observation_time) OVER (PARTITION BY epc_nbr)
