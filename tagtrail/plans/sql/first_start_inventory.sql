WITH newest AS (
    SELECT * FROM parse_item_events
    QUALIFY row_number() OVER (PARTITION BY epc_nbr ORDER BY obsv_time DESC, received_at, msg_id) = 1
)
SELECT upc_nbr, coalesce(nullif(to_floor, ''), 'ABSENT') AS floor, coalesce(nullif(to_zone, ''), 'ABSENT') AS zone_name,
    coalesce(nullif(to_fac, ''), 'ABSENT') AS facility, count(*) AS qty,
    (SELECT max(received_at) FROM item_messages) AS last_updt_time
FROM newest JOIN product_codes USING (epc_nbr)
GROUP BY 1, 2, 3, 4
