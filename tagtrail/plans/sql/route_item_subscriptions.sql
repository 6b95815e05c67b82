SELECT f.filter_id, e.epc_nbr, e.obsv_time, e.from_zone, e.to_zone, e.to_fac
FROM queue_filters f JOIN item_moves e
    ON (coalesce(f.job_id, '') = '' OR f.job_id = e.job_id)
    AND (coalesce(f.epc, '') = '' OR f.epc = e.epc_nbr)
    AND (coalesce(f.from_zone, '') = '' OR f.from_zone = e.from_zone)
    AND (coalesce(f.to_zone, '') = '' OR f.to_zone = e.to_zone)
    AND (coalesce(f.from_facility, '') = '' OR f.from_facility = e.from_fac)
    AND (coalesce(f.to_facility, '') = '' OR f.to_facility = e.to_fac)
    AND (f.zone_transitions_only IS NOT TRUE OR e.from_zone IS DISTINCT FROM e.to_zone)
    AND (coalesce(f.min_distance, 0) <= 0 OR e.squared >= f.min_distance::DOUBLE * f.min_distance)
WHERE f.feed = 'item'
