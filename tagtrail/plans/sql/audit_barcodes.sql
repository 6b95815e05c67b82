WITH checked AS (
    SELECT upc_nbr, lpad(upc_nbr, 14, '0') AS padded,
        CASE WHEN regexp_full_match(upc_nbr, '\d{8}|\d{12,14}') THEN
            (10 - list_sum([TRY_CAST(padded[i] AS INT) * if(i % 2 = 1, 3, 1) FOR i IN range(1, 14)]) % 10) % 10
        END::INT AS check_digit,
        CASE
            WHEN regexp_matches(upc_nbr, '\D') THEN 'non_numeric'
            WHEN check_digit IS NULL THEN 'wrong_length'
            WHEN check_digit::VARCHAR <> padded[14] THEN 'wrong_check_digit'
            ELSE 'valid'
        END AS status
    FROM item_catalog
)
SELECT upc_nbr, status, check_digit, if(status = 'valid', padded, NULL) AS gtin14,
    count(*) OVER (PARTITION BY status) AS status_count
FROM checked
