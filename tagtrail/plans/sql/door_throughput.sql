WITH hourly AS (
    SELECT coalesce(nullif(threshold, ''), 'ABSENT') AS door,
        to_timestamp(floor(epoch(observation_time) / 3600) * 3600) AS hour_start,
        count(*) AS crossings, count(DISTINCT epc_nbr) AS tags, count(*) FILTER (to_zone = 'IN') AS inbound,
        count(*) FILTER (to_zone = 'OUT') AS outbound, avg(confidence) AS mean_confidence
    FROM threshold_hist
    GROUP BY ALL
)
SELECT door AS threshold, hour_start, crossings, tags, inbound, outbound,
    sum(inbound - outbound) OVER (PARTITION BY door ORDER BY hour_start)::BIGINT AS balance, mean_confidence
FROM hourly
