SELECT upc_nbr, partition_value, company_prefix, item_reference, count(DISTINCT (filter_value, serial_no)) AS tags,
    count(*) OVER (PARTITION BY upc_nbr) AS encodings
FROM sgtin_codes SEMI JOIN stored_sightings USING (epc_nbr)
GROUP BY upc_nbr, partition_value, company_prefix, item_reference
QUALIFY encodings > 1
