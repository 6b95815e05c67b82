-- The stored master rows, which have no source, and every stored or live sighting as a master row.
SELECT * FROM epc_master
UNION ALL BY NAME
SELECT s.*, last_obsv_time AS last_updt_time, upc_nbr
FROM (SELECT * FROM stored_sightings UNION ALL BY NAME SELECT * FROM live_sightings) s
JOIN product_codes USING (epc_nbr)
