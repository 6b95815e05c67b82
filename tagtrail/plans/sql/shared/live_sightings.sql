-- Every event that the feeds add to the histories as a sighting, with its arrival time.
SELECT epc_nbr, last_obsv_time,
    coalesce(nullif(tag_id, ''), 'ABSENT') AS tag_id, coalesce(nullif(zone_name, ''), 'ABSENT') AS zone_name,
    coalesce(nullif(floor, ''), 'ABSENT') AS floor, coalesce(nullif(facility, ''), 'ABSENT') AS facility,
    x_coord, y_coord, source, received_at
FROM (
    SELECT epc_nbr, obsv_time, tag_id, to_zone, to_floor, to_fac, to_x, to_y, 'item', received_at
    FROM kept_item_events
    UNION ALL
    SELECT epc_nbr, observation_time, NULL, threshold, job_name, to_zone, 0, 0, 'threshold', received_at
    FROM kept_crossings
) AS s(epc_nbr, last_obsv_time, tag_id, zone_name, floor, facility, x_coord, y_coord, source, received_at)
WHERE received_at IS NOT NULL
