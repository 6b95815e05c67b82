SELECT msg_id, received_at,
    doc ->> 'epc' AS epc_nbr, doc ->> 'tagId' AS tag_id, doc ->> 'jobId' AS job_id,
    doc ->> 'fromZone' AS from_zone, doc ->> 'fromFloor' AS from_floor,
    doc ->> 'toZone' AS to_zone, doc ->> 'toFloor' AS to_floor,
    doc ->> 'fromFacility' AS from_fac, doc ->> 'toFacility' AS to_fac,
    coalesce(TRY_CAST(doc ->> 'fromX' AS DOUBLE), 0) AS from_x,
    coalesce(TRY_CAST(doc ->> 'fromY' AS DOUBLE), 0) AS from_y,
    coalesce(TRY_CAST(doc ->> 'toX' AS DOUBLE), 0) AS to_x,
    coalesce(TRY_CAST(doc ->> 'toY' AS DOUBLE), 0) AS to_y,
    event_time AS obsv_time
FROM checked_messages
WHERE feed = 'item' AND reason IS NULL
