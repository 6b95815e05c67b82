-- Every tag of the histories, master and feeds, with its class, its URI groups and, if it is hex, its bits as text.
SELECT epc_nbr,
    string_split(regexp_replace(epc_nbr, '^urn:epc:tag:sgtin-96:', ''), '.') AS g,
    CASE WHEN regexp_full_match(epc_nbr, '[0-9A-Fa-f]{24}') THEN unhex(epc_nbr)::BIT::VARCHAR END AS bits,
    CASE
        WHEN contains(epc_nbr, '.') THEN CASE
            WHEN NOT regexp_full_match(epc_nbr, '(urn:epc:tag:sgtin-96:)?\d+\.\d+\.\d+\.\d+') THEN 'uri_syntax'
            WHEN coalesce(TRY_CAST(g[1] AS BIGINT) > 7, true) THEN 'uri_filter'
            WHEN length(g[2]) NOT BETWEEN 6 AND 12 OR length(g[2] || g[3]) <> 13 THEN 'uri_digits'
            WHEN coalesce(TRY_CAST(g[4] AS BIGINT) >= 274877906944, true) THEN 'uri_serial'
            ELSE 'valid_uri'
        END
        WHEN length(epc_nbr) <> 24 THEN 'hex_length'
        WHEN bits IS NULL THEN 'hex_characters'
        WHEN bits[1:8] <> '00110000' THEN 'hex_header'
        WHEN bits[12:14] = '111' THEN 'hex_partition'
        ELSE 'valid_hex'
    END AS tag_class
FROM (
    SELECT epc_nbr FROM stored_sightings
    UNION SELECT epc_nbr FROM epc_master
    UNION SELECT doc ->> 'epc' FROM checked_messages WHERE reason IS NULL
)
