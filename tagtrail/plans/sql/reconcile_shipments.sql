WITH shipped AS (
    SELECT threshold, load_start, epc_nbr, split_part(threshold, '/', 1) AS origin, max(observation_time) AS shipped_at
    FROM loaded_crossings
    WHERE to_zone = 'OUT' AND contains(threshold, '/SHIP')
    GROUP BY ALL
), seen AS (
    SELECT epc_nbr AS tag, obsv_time AS seen_at, to_fac AS site, true AS is_read FROM item_event_hist
    UNION ALL
    SELECT epc_nbr, observation_time, split_part(threshold, '/', 1), false FROM threshold_hist WHERE to_zone = 'IN'
), followed AS (
    SELECT threshold, load_start, epc_nbr, shipped_at,
        min({'at': seen_at, 'site': site}) FILTER (site <> origin AND site NOT IN ('', 'ABSENT')) AS receipt,
        bool_or(site = origin AND is_read) AS stayed
    FROM shipped LEFT JOIN seen ON tag = epc_nbr AND seen_at > shipped_at AND seen_at <= shipped_at + INTERVAL 48 HOURS
    GROUP BY ALL
)
SELECT threshold, load_start, epc_nbr, shipped_at,
    CASE
        WHEN receipt IS NOT NULL THEN 'received'
        WHEN stayed THEN 'not_left'
        WHEN shipped_at + INTERVAL 48 HOURS > '2025-03-15 00:00:00Z' THEN 'in_transit'
        ELSE 'lost'
    END AS status,
    receipt['site'] AS destination, receipt['at'] AS arrived_at
FROM followed
