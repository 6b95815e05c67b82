-- The fields of every valid tag.
SELECT epc_nbr, 'hex' AS tag_form, TRY_CAST('0b' || bits[9:11] AS INT) AS filter_value, p AS partition_value,
    TRY_CAST('0b' || bits[15:14 + width] AS BIGINT) AS company_prefix,
    TRY_CAST('0b' || bits[15 + width:58] AS BIGINT) AS item_reference,
    TRY_CAST('0b' || bits[59:96] AS BIGINT) AS serial_no
FROM (
    SELECT *, TRY_CAST('0b' || bits[12:14] AS INT) AS p, [40, 37, 34, 30, 27, 24, 20][p + 1] AS width FROM tag_classes
)
WHERE tag_class = 'valid_hex'
UNION ALL
SELECT epc_nbr, 'uri', TRY_CAST(g[1] AS INT), length(g[3])::INT - 1,
    TRY_CAST(g[2] AS BIGINT), TRY_CAST(g[3] AS BIGINT), TRY_CAST(g[4] AS BIGINT)
FROM tag_classes
WHERE tag_class = 'valid_uri'
