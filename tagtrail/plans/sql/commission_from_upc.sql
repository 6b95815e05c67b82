SELECT l.*, item_desc FROM encoded_labels l LEFT JOIN item_catalog ON upc_nbr = barcode WHERE length(barcode) = 12
