SELECT s.epc_nbr,
    CASE
        WHEN m.epc_nbr IS NULL THEN 'insert'
        WHEN m.last_obsv_time >= s.last_obsv_time THEN 'stale'
        WHEN coalesce(nullif(m.facility, ''), 'ABSENT') <> s.facility
            OR coalesce(nullif(m.floor, ''), 'ABSENT') <> s.floor
            OR coalesce(nullif(m.zone_name, ''), 'ABSENT') <> s.zone_name THEN 'move'
        ELSE 'seen'
    END AS action,
    m.facility AS old_facility, m.zone_name AS old_zone, m.last_obsv_time AS old_time,
    s.facility AS new_facility, s.zone_name AS new_zone, s.last_obsv_time AS new_time
FROM last_known_location s LEFT JOIN epc_master m ON m.epc_nbr = s.epc_nbr
