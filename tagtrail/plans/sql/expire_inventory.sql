SELECT * FROM upc_inv_loc WHERE last_updt_time IS NULL OR last_updt_time >= TIMESTAMPTZ '2025-03-08 00:00:00Z'
