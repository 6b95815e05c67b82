SELECT m.facility, c.dept_nbr, d.dept_desc, count(*) AS qty, count(*) - count(retail_price) AS unpriced,
    sum(coalesce(retail_price, 0)) AS retail_value, sum(coalesce(item_cost, 0)) AS cost_value
FROM epc_master m LEFT JOIN item_catalog c USING (upc_nbr) LEFT JOIN dept d USING (dept_nbr)
GROUP BY ALL
