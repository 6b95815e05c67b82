SELECT order_no,
    CASE
        WHEN barcode IS NULL THEN 'barcode_missing'
        WHEN regexp_matches(barcode, '\D') THEN 'barcode_non_numeric'
        WHEN length(barcode) NOT IN (8, 12, 13, 14) THEN 'barcode_wrong_length'
        WHEN NOT adds_up THEN 'barcode_wrong_check_digit'
        WHEN NOT usable THEN 'barcode_not_upc_or_gtin'
        WHEN prefix_len IS NULL OR prefix_len NOT BETWEEN 6 AND 12 THEN 'prefix_length'
        WHEN serial_no IS NULL THEN 'serial_missing'
        WHEN serial_no NOT BETWEEN 0 AND 274877906943 THEN 'serial_out_of_range'
    END AS problem,
    count(*) AS requests
FROM checked_requests
WHERE problem IS NOT NULL
GROUP BY ALL
