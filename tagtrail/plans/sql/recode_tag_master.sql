WITH cells AS (
    SELECT p.upc_nbr, coalesce(nullif(floor, ''), 'ABSENT') AS floor,
        coalesce(nullif(zone_name, ''), 'ABSENT') AS zone_name, coalesce(nullif(facility, ''), 'ABSENT') AS facility,
        count(*) AS qty, count(*) FILTER (p.upc_nbr <> m.upc_nbr) AS recoded
    FROM epc_master m JOIN product_codes p USING (epc_nbr)
    GROUP BY ALL
)
SELECT upc_nbr, floor, zone_name, facility, coalesce(c.qty, 0) AS qty, coalesce(recoded, 0) AS recoded,
    if(c.qty IS NULL AND s.qty = 0, s.last_updt_time, TIMESTAMPTZ '2025-03-15 00:00:00Z') AS last_updt_time
FROM cells c FULL JOIN upc_inv_loc s USING (upc_nbr, floor, zone_name, facility)
