-- Every valid tag with its fields and the product code that follows from them.
SELECT *,
    printf('%0' || (11 - partition_value) || 'd', company_prefix)
        || if(partition_value > 0, printf('%0' || partition_value || 'd', item_reference), '') AS stem,
    repeat('0', 13 - length(stem)) || stem AS padded,
    stem || (10 - list_sum([padded[i]::INT * if(i % 2 = 1, 3, 1) FOR i IN range(1, 14)]) % 10) % 10 AS upc_nbr
FROM tag_fields
