WITH printed AS (
    SELECT *, count(*) OVER (PARTITION BY epc_hex) AS printings
    FROM (SELECT DISTINCT order_no, epc_hex FROM encoded_labels)
)
SELECT order_no, count(*) AS label_count, count(read_count) AS seen, count(*) FILTER (printings > 1) AS reused,
    seen / label_count AS read_rate
FROM printed LEFT JOIN tag_registry USING (epc_hex)
GROUP BY order_no
