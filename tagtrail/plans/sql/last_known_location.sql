SELECT * FROM merge_sightings QUALIFY last_obsv_time = max(last_obsv_time) OVER (PARTITION BY epc_nbr)
