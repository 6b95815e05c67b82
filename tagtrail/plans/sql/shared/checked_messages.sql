-- The messages of both feeds as JSON documents, with their observation time and the reason for rejecting them.
WITH documents AS (
    SELECT *,
        floor(epoch(received_at) / 25)::BIGINT AS batch_id,
        CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body::JSON END END AS doc
    FROM (
        SELECT 'item' AS feed, *,
            ['fromX', 'fromY', 'toX', 'toY'] AS numbers,
            ['epc', 'tagId', 'jobId', 'fromZone', 'fromFloor', 'toZone', 'toFloor', 'fromFacility', 'toFacility']
                AS texts
        FROM item_messages
        UNION ALL
        SELECT 'threshold', *, ['confidence'], ['epc', 'fromZone', 'toZone', 'threshold', 'jobId', 'jobName']
        FROM threshold_messages
    )
), timed AS (
    SELECT *,
        doc ->> 'observationTime' AS time_text,
        TRY_CAST(CASE
            WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?') THEN time_text || 'Z'
            WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)')
                THEN time_text
        END AS TIMESTAMPTZ) AS event_time
    FROM documents
)
SELECT feed, msg_id, received_at, batch_id, body, doc, event_time,
    CASE
        WHEN doc IS NULL OR list_bool_or(
            [NOT regexp_full_match(doc ->> member, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') FOR member IN numbers]
        ) THEN 'malformed'
        WHEN coalesce(doc ->> 'epc', '') = '' THEN 'no_epc'
        WHEN event_time IS NULL THEN 'bad_time'
        WHEN list_max([length(doc ->> member) FOR member IN texts]) > 128 THEN 'too_long'
    END AS reason
FROM timed
