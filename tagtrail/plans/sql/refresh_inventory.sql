WITH counted AS (
    SELECT upc_nbr, coalesce(nullif(floor, ''), 'ABSENT') AS floor,
        coalesce(nullif(zone_name, ''), 'ABSENT') AS zone_name,
        coalesce(nullif(facility, ''), 'ABSENT') AS facility, count(*) AS qty
    FROM refresh_tag_master
    GROUP BY ALL
)
SELECT *, TIMESTAMPTZ '2025-03-15 00:00:00Z' AS last_updt_time FROM counted
UNION ALL
SELECT * FROM expire_inventory ANTI JOIN counted USING (upc_nbr, floor, zone_name, facility)
