SELECT upc_nbr, floor, zone_name, facility, coalesce(c.qty, 0) AS qty, s.qty AS old_qty,
    if(c.qty IS NULL AND s.qty = 0, s.last_updt_time, TIMESTAMPTZ '2025-03-15 00:00:00Z') AS last_updt_time
FROM master_cells c FULL JOIN upc_inv_loc s USING (upc_nbr, floor, zone_name, facility)
