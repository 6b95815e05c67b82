SELECT code_mode, upc_nbr, floor, zone_name, facility, count(*) AS qty
FROM last_known_location JOIN (
    SELECT 'sgtin' AS code_mode, epc_nbr, upc_nbr FROM sgtin_codes
    UNION ALL
    SELECT 'custom', epc_nbr, upc_nbr FROM custom_codes
) USING (epc_nbr)
GROUP BY ALL
