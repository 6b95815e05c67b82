SELECT facility, zone_name, count(*) AS visits, count(DISTINCT epc_nbr) AS tags, avg(dwell) AS mean_s,
    list(dwell ORDER BY dwell)[(count(*) + 1) // 2] AS median_s,
    list(dwell ORDER BY dwell)[(9 * count(*) + 9) // 10] AS p90_s,
    max(dwell) AS max_s
FROM (SELECT *, (epoch_us(left_at) - epoch_us(entered_at)) / 1000000 AS dwell FROM zone_visits)
WHERE left_at IS NOT NULL
GROUP BY facility, zone_name
