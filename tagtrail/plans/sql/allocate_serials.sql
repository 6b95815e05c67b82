WITH topped AS (
    SELECT *, padded[2:13] AS product,
        max(if(serial_no BETWEEN 0 AND 274877906943, serial_no, 0)) OVER (PARTITION BY padded[2:13]) AS top
    FROM checked_requests
    WHERE usable
), numbered AS (
    SELECT *, top + row_number() OVER (PARTITION BY product ORDER BY requested_at NULLS LAST, order_no) AS allocated
    FROM topped
    WHERE serial_no IS NULL
)
SELECT product, allocated AS serial_no, order_no, allocated < 274877906944 AS fits FROM numbered
