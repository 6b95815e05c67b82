SELECT line_no, split_part(line, ',', 1) AS description, split_part(line, ',', 2) AS upc
FROM item_file
WHERE contains(line, ',')
