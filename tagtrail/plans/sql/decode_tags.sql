SELECT * FROM tag_fields SEMI JOIN stored_sightings USING (epc_nbr)
