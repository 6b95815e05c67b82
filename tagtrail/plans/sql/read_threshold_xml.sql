SELECT file_id, child['epc'] AS epc_nbr, TRY_CAST(child['observationTime'] AS TIMESTAMPTZ) AS observation_time,
    child['fromZone'] AS from_zone, child['toZone'] AS to_zone, child['threshold'] AS threshold,
    TRY_CAST(child['confidence'] AS DOUBLE) AS confidence, child['jobId'] AS job_id, child['dockDoor'] AS job_name
FROM xml_records
WHERE feed = 'threshold'
