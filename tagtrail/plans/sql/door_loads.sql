SELECT threshold, to_zone, load_start, load_end, upc_nbr, count(DISTINCT epc_nbr) AS qty,
    sum(qty) OVER (PARTITION BY threshold, to_zone, load_start)::BIGINT AS load_qty
FROM loaded_crossings JOIN product_codes USING (epc_nbr)
GROUP BY threshold, to_zone, load_start, load_end, upc_nbr
