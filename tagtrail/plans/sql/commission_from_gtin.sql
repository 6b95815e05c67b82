SELECT * FROM encoded_labels WHERE length(barcode) = 14
