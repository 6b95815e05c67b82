WITH steps AS (
    SELECT *, epoch_us(obsv_time) - epoch_us(lag(obsv_time) OVER by_tag) AS gap,
        to_fac <> lag(to_fac) OVER by_tag AS elsewhere
    FROM item_event_hist
    WHERE to_fac NOT IN ('', 'ABSENT')
    WINDOW by_tag AS (PARTITION BY epc_nbr ORDER BY obsv_time)
)
SELECT epc_nbr, count(*) FILTER (jump) AS jumps, min(obsv_time) FILTER (jump) AS first_jump_at,
    min(gap) FILTER (jump) AS min_gap_us, count(DISTINCT to_fac) AS facilities
FROM (SELECT *, elsewhere AND gap <= 600000000 AS jump FROM steps)
GROUP BY epc_nbr
HAVING jumps > 0
