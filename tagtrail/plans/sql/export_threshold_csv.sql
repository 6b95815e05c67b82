SELECT epc_nbr AS epc, observation_time, nullif(from_zone, '') AS from_zone, nullif(to_zone, '') AS to_zone,
    nullif(threshold, '') AS threshold, confidence, nullif(job_id, '') AS job_id, nullif(job_name, '') AS job_name
FROM parse_threshold_events
