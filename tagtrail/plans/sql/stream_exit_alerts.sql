SELECT c.epc_nbr, observation_time, threshold, confidence, upc_nbr, retail_price
FROM threshold_hist c JOIN product_codes USING (epc_nbr) LEFT JOIN item_catalog USING (upc_nbr)
WHERE c.to_zone = 'OUT' AND ends_with(threshold, '/EXIT') AND NOT EXISTS (
    SELECT 1 FROM item_event_hist e
    WHERE e.epc_nbr = c.epc_nbr AND e.to_zone = 'CHECKOUT'
        AND obsv_time BETWEEN observation_time - INTERVAL 30 MINUTES AND observation_time
)
