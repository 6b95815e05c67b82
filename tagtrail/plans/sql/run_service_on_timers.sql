WITH refreshes AS (
    SELECT to_timestamp(120 * unnest(generate_series(min(period) + 1, max(period) + 6))) AS as_of
    FROM (SELECT floor(epoch(received_at) / 120)::BIGINT AS period FROM checked_messages)
), masters AS (
    SELECT * FROM refreshes JOIN master_candidates ON received_at IS NULL OR received_at < as_of
    QUALIFY row_number() OVER (
        PARTITION BY as_of, epc_nbr ORDER BY last_obsv_time DESC NULLS LAST, source NULLS FIRST
    ) = 1
), versions AS (
    SELECT upc_nbr, coalesce(nullif(floor, ''), 'ABSENT') AS floor,
        coalesce(nullif(zone_name, ''), 'ABSENT') AS zone_name,
        coalesce(nullif(facility, ''), 'ABSENT') AS facility, count(*) AS qty,
        as_of AS last_updt_time, as_of AS counted_at
    FROM masters
    GROUP BY ALL
    UNION ALL
    SELECT *, NULL FROM upc_inv_loc
), cells AS (
    -- Every cell known at each refresh, with whether retention keeps it then and whether it kept it the time before.
    SELECT as_of, qty, counted_at IS NOT DISTINCT FROM as_of AS counted,
        (last_updt_time < as_of - INTERVAL 168 HOURS) IS NOT TRUE AS stays,
        as_of = (SELECT min(as_of) FROM refreshes)
            OR last_updt_time >= as_of - INTERVAL 168 HOURS - INTERVAL 120 SECONDS AS stayed
    FROM refreshes JOIN versions ON counted_at IS NULL OR counted_at <= as_of
    QUALIFY row_number() OVER (
        PARTITION BY as_of, upc_nbr, floor, zone_name, facility ORDER BY counted_at DESC NULLS LAST
    ) = 1
)
SELECT as_of AS refresh_time,
    (
        SELECT count(*) FROM kept_item_events
        WHERE obsv_time >= as_of - INTERVAL 120 SECONDS AND (received_at >= as_of) IS NOT TRUE
    ) AS item_rows,
    (
        SELECT count(*) FROM kept_crossings
        WHERE observation_time >= as_of - INTERVAL 120 SECONDS AND (received_at >= as_of) IS NOT TRUE
    ) AS threshold_rows,
    coalesce(sum(qty) FILTER (counted), 0)::BIGINT AS master_tags,
    count(*) FILTER (stays) AS inventory_cells,
    count(*) FILTER (stays AND NOT counted) AS vacated_cells,
    count(*) FILTER (stayed AND NOT stays) AS expired_cells,
    coalesce(sum(qty) FILTER (stays), 0)::BIGINT AS total_qty
FROM refreshes LEFT JOIN cells USING (as_of)
GROUP BY as_of
