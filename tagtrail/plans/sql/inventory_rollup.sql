SELECT (3 - grouping(facility) - grouping(floor) - grouping(zone_name))::INT AS depth, facility, floor, zone_name,
    sum(qty)::BIGINT AS qty, count(DISTINCT upc_nbr) AS products
FROM master_cells
GROUP BY ROLLUP (facility, floor, zone_name)
HAVING count(*) > 0
