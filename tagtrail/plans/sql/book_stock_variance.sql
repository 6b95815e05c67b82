SELECT upc_nbr, c.upc_nbr IS NOT NULL AS listed, coalesce(tags, 0) AS counted, on_hand, counted - on_hand AS surplus,
    if(avg_rate_of_sale > 0 AND NOT isnan(avg_rate_of_sale), counted / avg_rate_of_sale, NULL) AS days_of_supply
FROM (SELECT upc_nbr, count(*) AS tags FROM epc_master WHERE facility <> 'OUT' GROUP BY upc_nbr)
FULL JOIN item_catalog c USING (upc_nbr)
