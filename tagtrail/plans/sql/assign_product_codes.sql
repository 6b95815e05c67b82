SELECT * FROM product_codes SEMI JOIN stored_sightings USING (epc_nbr)
