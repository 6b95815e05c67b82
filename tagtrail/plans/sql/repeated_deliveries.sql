SELECT 'item' AS feed, m.msg_id, epc_nbr, obsv_time AS event_time, k.msg_id AS kept_msg_id,
    (m.tag_id, m.job_id, m.from_zone, m.from_floor, m.to_zone, m.to_floor, m.from_fac, m.to_fac,
        m.from_x, m.from_y, m.to_x, m.to_y)
    IS DISTINCT FROM
    (k.tag_id, k.job_id, k.from_zone, k.from_floor, k.to_zone, k.to_floor, k.from_fac, k.to_fac,
        coalesce(k.from_x, 0), coalesce(k.from_y, 0), coalesce(k.to_x, 0), coalesce(k.to_y, 0)) AS conflicting
FROM parse_item_events m JOIN kept_item_events k USING (epc_nbr, obsv_time)
WHERE k.msg_id IS NULL OR k.msg_id <> m.msg_id
UNION ALL
SELECT 'threshold', m.msg_id, epc_nbr, observation_time, k.msg_id,
    (m.from_zone, m.to_zone, m.threshold, m.confidence, m.job_id, m.job_name)
    IS DISTINCT FROM
    (k.from_zone, k.to_zone, k.threshold, coalesce(k.confidence, 0), k.job_id, k.job_name)
FROM parse_threshold_events m JOIN kept_crossings k USING (epc_nbr, observation_time)
WHERE k.msg_id IS NULL OR k.msg_id <> m.msg_id
