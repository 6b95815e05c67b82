SELECT m.facility, upc_nbr, shelf_qty, count(*) FILTER (m.zone_name = d.zone_name) AS on_shelf,
    count(*) FILTER (m.zone_name = 'STOCKROOM') AS in_stockroom, least(shelf_qty - on_shelf, in_stockroom) AS pick_qty
FROM epc_master m JOIN item_catalog USING (upc_nbr) JOIN dept d USING (dept_nbr)
WHERE shelf_qty IS NOT NULL AND d.zone_name IS NOT NULL
GROUP BY m.facility, upc_nbr, shelf_qty
HAVING pick_qty > 0
