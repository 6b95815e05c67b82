-- Label requests with their barcode padded to 14 digits, and whether it is a valid UPC or GTIN.
SELECT *, lpad(barcode, 14, '0') AS padded,
    list_sum([TRY_CAST(padded[i] AS INT) * if(i % 2 = 1, 3, 1) FOR i IN range(1, 15)]) % 10 = 0 AS adds_up,
    regexp_full_match(barcode, '\d{12}|\d{14}') AND adds_up AS usable
FROM label_requests
