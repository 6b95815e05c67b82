WITH spelled AS (
    SELECT epc_nbr, [40, 37, 34, 30, 27, 24, 20][partition_value + 1] AS width,
        hex((((((48 * 8 + filter_value) * 8 + partition_value)::HUGEINT << width) + company_prefix) << (82 - width))
            + (item_reference::HUGEINT << 38) + serial_no) AS epc_hex,
        printf('urn:epc:tag:sgtin-96:%d.%0' || (12 - partition_value) || 'd.%0' || (partition_value + 1) || 'd.%d',
            filter_value, company_prefix, item_reference, serial_no) AS epc_uri
    FROM tag_fields
)
SELECT epc_hex, epc_uri, count(DISTINCT epc_nbr) AS spellings, count(*) AS read_count,
    min(last_obsv_time) AS first_seen, max(last_obsv_time) AS last_seen
FROM stored_sightings JOIN spelled USING (epc_nbr)
GROUP BY ALL
