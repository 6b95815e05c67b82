-- The prefix lookup of every tag.
SELECT epc_nbr, coalesce(arg_min(upc, line_no), epc_nbr[1:11]) AS upc_nbr, min(line_no) AS line_no
FROM tag_classes LEFT JOIN read_item_file ON length(upc) IN (4, 7, 9, 11) AND starts_with(epc_nbr, upc)
GROUP BY epc_nbr
