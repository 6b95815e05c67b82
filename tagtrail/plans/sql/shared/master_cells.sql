-- The stored master's tags counted per cell.
SELECT upc_nbr, coalesce(nullif(floor, ''), 'ABSENT') AS floor, coalesce(nullif(zone_name, ''), 'ABSENT') AS zone_name,
    coalesce(nullif(facility, ''), 'ABSENT') AS facility, count(*) AS qty
FROM epc_master
GROUP BY ALL
