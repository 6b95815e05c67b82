-- Every row of both stored histories as a sighting.
SELECT epc_nbr, last_obsv_time,
    coalesce(nullif(tag_id, ''), 'ABSENT') AS tag_id, coalesce(nullif(zone_name, ''), 'ABSENT') AS zone_name,
    coalesce(nullif(floor, ''), 'ABSENT') AS floor, coalesce(nullif(facility, ''), 'ABSENT') AS facility,
    coalesce(x, 0) AS x_coord, coalesce(y, 0) AS y_coord, source
FROM (
    SELECT epc_nbr, obsv_time, tag_id, to_zone, to_floor, to_fac, to_x, to_y, 'item' FROM item_event_hist
    UNION ALL
    SELECT epc_nbr, observation_time, NULL, threshold, job_name, to_zone, 0, 0, 'threshold' FROM threshold_hist
) AS s(epc_nbr, last_obsv_time, tag_id, zone_name, floor, facility, x, y, source)
