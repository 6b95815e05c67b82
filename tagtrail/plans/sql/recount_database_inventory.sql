SELECT *, TIMESTAMPTZ '2025-03-15 00:00:00Z' AS last_updt_time FROM master_cells
UNION ALL
SELECT * FROM expire_inventory ANTI JOIN master_cells USING (upc_nbr, floor, zone_name, facility)
