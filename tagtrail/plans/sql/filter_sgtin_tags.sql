SELECT * FROM item_event_hist SEMI JOIN tag_fields USING (epc_nbr)
