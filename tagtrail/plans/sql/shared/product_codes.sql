-- The product code of every tag.
SELECT epc_nbr, coalesce(s.upc_nbr, c.upc_nbr) AS upc_nbr,
    CASE WHEN s.upc_nbr IS NOT NULL THEN 'sgtin' WHEN line_no IS NOT NULL THEN 'listed' ELSE 'fallback' END AS method
FROM custom_codes c LEFT JOIN sgtin_codes s USING (epc_nbr)
