SELECT * EXCLUDE (source)
FROM (
    SELECT * FROM epc_master
    UNION ALL BY NAME
    SELECT s.*, last_obsv_time AS last_updt_time, upc_nbr FROM last_known_location s JOIN product_codes USING (epc_nbr)
)
QUALIFY row_number() OVER (PARTITION BY epc_nbr ORDER BY last_obsv_time DESC NULLS LAST, source NULLS FIRST) = 1
