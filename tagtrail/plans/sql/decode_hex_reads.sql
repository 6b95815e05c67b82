WITH spelled AS (
    SELECT epc_nbr, obsv_time, replace(epc_nbr, ' ', '') AS digits,
        CASE WHEN regexp_full_match(digits, '30[0-9A-Fa-f]{22}') THEN unhex(digits)::BIT::VARCHAR END AS any_bits,
        CASE WHEN any_bits[12:14] <> '111' THEN any_bits END AS bits,
        ('0b' || bits[12:14])::INT AS p,
        [40, 37, 34, 30, 27, 24, 20][p + 1] AS width
    FROM item_event_hist
)
SELECT epc_nbr, obsv_time, ('0b' || bits[1:8])::INT AS header, ('0b' || bits[9:11])::INT AS filter_value,
    p AS partition_value, ('0b' || bits[15:14 + width])::BIGINT AS company_prefix,
    ('0b' || bits[15 + width:58])::BIGINT AS item_reference, ('0b' || bits[59:96])::BIGINT AS serial_no
FROM spelled
