SELECT upc_nbr, floor, zone_name, facility, count(*) AS qty
FROM last_known_location JOIN product_codes USING (epc_nbr)
GROUP BY ALL
