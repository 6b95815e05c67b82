SELECT msg_id, received_at,
    doc ->> 'epc' AS epc_nbr, event_time AS observation_time,
    doc ->> 'fromZone' AS from_zone, doc ->> 'toZone' AS to_zone, doc ->> 'threshold' AS threshold,
    coalesce(TRY_CAST(doc ->> 'confidence' AS DOUBLE), 0) AS confidence,
    doc ->> 'jobId' AS job_id, doc ->> 'jobName' AS job_name
FROM checked_messages
WHERE feed = 'threshold' AND reason IS NULL
