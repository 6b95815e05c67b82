WITH passages AS (
    SELECT to_zone, threshold AS to_door,
        lag(to_zone) OVER by_tag AS side_before, lag(threshold) OVER by_tag AS from_door,
        (epoch_us(observation_time) - epoch_us(lag(observation_time) OVER by_tag)) / 1000000 AS transit
    FROM threshold_hist
    WHERE to_zone IN ('IN', 'OUT') AND threshold <> ''
    WINDOW by_tag AS (PARTITION BY epc_nbr ORDER BY observation_time)
)
SELECT from_door, to_door, count(*) AS transfers, min(transit) AS min_s, avg(transit) AS mean_s, max(transit) AS max_s
FROM passages
WHERE side_before = 'OUT' AND to_zone = 'IN' AND from_door <> to_door
GROUP BY ALL
