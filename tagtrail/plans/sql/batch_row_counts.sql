SELECT feed, batch_id, count(*) AS messages, count(delay) AS valid,
    count(DISTINCT doc ->> 'epc') FILTER (reason IS NULL) AS tags,
    count(*) FILTER (delay > 120000000) AS late,
    count(*) FILTER (delay < 0) AS early,
    max(delay) AS max_delay_us
FROM (
    SELECT *, CASE WHEN reason IS NULL THEN epoch_us(received_at) - epoch_us(event_time) END AS delay
    FROM checked_messages
)
GROUP BY feed, batch_id
