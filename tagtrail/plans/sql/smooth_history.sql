SELECT epc_nbr, avg(from_x) AS fromx_ma, avg(from_y) AS fromy_ma, avg(to_x) AS tox_ma, avg(to_y) AS toy_ma,
    weighted_avg(from_x, weight) AS fromx_wma, weighted_avg(from_y, weight) AS fromy_wma,
    weighted_avg(to_x, weight) AS tox_wma, weighted_avg(to_y, weight) AS toy_wma,
    to_timestamp((floor(epoch(obsv_time) / 25) + 1) * 25) AS calc_time
FROM trail_entries
GROUP BY epc_nbr, calc_time
