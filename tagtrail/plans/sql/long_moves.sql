SELECT epc_nbr, obsv_time, from_zone, to_zone, sqrt(squared) AS distance_m FROM item_moves WHERE squared >= 9
