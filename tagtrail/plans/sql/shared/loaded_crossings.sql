-- The crossings that name a door and a side, with the start and end of their load.
WITH paused AS (
    SELECT *, epoch_us(observation_time) - epoch_us(lag(observation_time) OVER by_door) AS pause
    FROM threshold_hist
    WHERE threshold <> '' AND to_zone <> ''
    WINDOW by_door AS (PARTITION BY threshold, to_zone ORDER BY observation_time)
), numbered AS (
    SELECT *,
        sum(if(pause > 30000000, 1, 0)) OVER (PARTITION BY threshold, to_zone ORDER BY observation_time) AS load_no
    FROM paused
)
SELECT *, min(observation_time) OVER by_load AS load_start, max(observation_time) OVER by_load AS load_end
FROM numbered
WINDOW by_load AS (PARTITION BY threshold, to_zone, load_no)
