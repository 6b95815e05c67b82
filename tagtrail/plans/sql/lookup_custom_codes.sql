SELECT * FROM custom_codes SEMI JOIN stored_sightings USING (epc_nbr)
