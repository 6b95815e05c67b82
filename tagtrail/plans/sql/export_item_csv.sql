SELECT epc_nbr AS epc, nullif(tag_id, '') AS tag_id, nullif(job_id, '') AS job_id,
    nullif(from_zone, '') AS from_zone, nullif(from_floor, '') AS from_floor,
    nullif(to_zone, '') AS to_zone, nullif(to_floor, '') AS to_floor,
    nullif(from_fac, '') AS from_facility, nullif(to_fac, '') AS to_facility,
    from_x, from_y, to_x, to_y, obsv_time AS observation_time
FROM parse_item_events
