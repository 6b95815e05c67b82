SELECT epc_nbr, upc_nbr, m.facility, m.floor, m.zone_name, x_coord, y_coord, dept_nbr, d.zone_name AS home_zone
FROM epc_master m JOIN item_catalog USING (upc_nbr) JOIN dept d USING (dept_nbr)
WHERE m.zone_name <> d.zone_name AND m.zone_name IN (SELECT zone_name FROM dept)
