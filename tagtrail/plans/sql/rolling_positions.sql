SELECT epc_nbr, obsv_time, count(*) AS trail_reads, avg(to_x) AS x_ma, avg(to_y) AS y_ma,
    weighted_avg(to_x, weight) AS x_wma, weighted_avg(to_y, weight) AS y_wma
FROM trail_entries
GROUP BY epc_nbr, obsv_time
