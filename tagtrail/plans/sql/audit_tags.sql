SELECT source AS feed, tag_class, count(*) AS read_count, count(DISTINCT epc_nbr) AS tags
FROM stored_sightings JOIN tag_classes USING (epc_nbr)
GROUP BY ALL
