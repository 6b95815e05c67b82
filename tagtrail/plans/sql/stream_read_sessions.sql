WITH paused AS (
    SELECT *, epoch_us(obsv_time) - epoch_us(lag(obsv_time) OVER (PARTITION BY epc_nbr ORDER BY obsv_time)) AS pause
    FROM item_event_hist
), numbered AS (
    SELECT *, sum(if(pause > 120000000, 1, 0)) OVER (PARTITION BY epc_nbr ORDER BY obsv_time) AS session_no
    FROM paused
)
SELECT epc_nbr, min(obsv_time) AS session_start, max(obsv_time) AS session_end, count(*) AS read_count
FROM numbered
GROUP BY epc_nbr, session_no
