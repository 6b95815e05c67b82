-- The distinct valid label requests with their tags.
SELECT DISTINCT order_no, barcode, prefix_len, serial_no,
    'urn:epc:tag:sgtin-96:1.' || company || '.' || item || '.' || serial_no AS epc_uri,
    hex((((((48 * 8 + 1) * 8 + 12 - prefix_len)::HUGEINT << width) + company::BIGINT) << (82 - width))
        + (item::HUGEINT << 38) + serial_no) AS epc_hex
FROM (
    SELECT *, padded[2:prefix_len + 1] AS company, '0' || padded[prefix_len + 2:13] AS item,
        [20, 24, 27, 30, 34, 37, 40][prefix_len - 5] AS width
    FROM checked_requests
    WHERE usable AND prefix_len BETWEEN 6 AND 12 AND serial_no BETWEEN 0 AND 274877906943
)
