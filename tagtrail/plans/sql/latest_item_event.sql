SELECT * FROM item_event_hist QUALIFY obsv_time = max(obsv_time) OVER (PARTITION BY epc_nbr)
