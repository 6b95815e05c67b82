WITH refreshes AS (
    SELECT DISTINCT to_timestamp((floor(epoch(received_at) / 120) + 1) * 120) AS as_of
    FROM checked_messages
    WHERE reason IS NULL
), masters AS (
    SELECT * FROM refreshes JOIN master_candidates ON received_at IS NULL OR received_at < as_of
    QUALIFY row_number() OVER (
        PARTITION BY as_of, epc_nbr ORDER BY last_obsv_time DESC NULLS LAST, source NULLS FIRST
    ) = 1
), versions AS (
    SELECT upc_nbr, coalesce(nullif(floor, ''), 'ABSENT') AS floor,
        coalesce(nullif(zone_name, ''), 'ABSENT') AS zone_name,
        coalesce(nullif(facility, ''), 'ABSENT') AS facility, count(*) AS qty, as_of AS last_updt_time, as_of
    FROM masters
    GROUP BY ALL
    UNION ALL
    SELECT *, NULL FROM upc_inv_loc
)
SELECT * EXCLUDE (as_of)
FROM versions
QUALIFY row_number() OVER (PARTITION BY upc_nbr, floor, zone_name, facility ORDER BY as_of DESC NULLS LAST) = 1
    AND (last_updt_time < (SELECT max(as_of) FROM refreshes) - INTERVAL 168 HOURS) IS NOT TRUE
