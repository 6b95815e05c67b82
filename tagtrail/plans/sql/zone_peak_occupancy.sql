WITH stays AS (
    SELECT facility, zone_name, last_obsv_time AS since,
        lead(last_obsv_time) OVER (PARTITION BY epc_nbr ORDER BY last_obsv_time) AS ended
    FROM merge_sightings
), levels AS (
    SELECT *, sum(step) OVER (PARTITION BY facility, zone_name ORDER BY since)::BIGINT AS present
    FROM (
        SELECT facility, zone_name, since, 1 AS step FROM stays
        UNION ALL
        SELECT facility, zone_name, ended, -1 FROM stays WHERE ended IS NOT NULL
    )
)
SELECT facility, zone_name, max(present) AS peak_tags, first(since ORDER BY present DESC, since) AS peak_at,
    sum(step)::BIGINT AS final_tags
FROM levels
GROUP BY ALL
