WITH sold_tags AS (
    SELECT epc_nbr
    FROM threshold_hist ANTI JOIN stream_exit_alerts USING (epc_nbr, observation_time)
    WHERE to_zone = 'OUT' AND ends_with(threshold, '/EXIT')
        AND observation_time >= '2025-03-01 00:00:00Z' AND observation_time < '2025-03-15 00:00:00Z'
), sales AS (
    SELECT upc_nbr, count(*) FILTER (epc_nbr IN (SELECT epc_nbr FROM sold_tags)) AS sold
    FROM product_codes SEMI JOIN stored_sightings USING (epc_nbr)
    GROUP BY upc_nbr
)
SELECT upc_nbr, coalesce(sold, 0) AS sold, avg_rate_of_sale AS old_rate,
    coalesce(sales.sold / 14, avg_rate_of_sale) AS avg_rate_of_sale
FROM item_catalog LEFT JOIN sales USING (upc_nbr)
