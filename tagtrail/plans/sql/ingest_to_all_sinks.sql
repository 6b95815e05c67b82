WITH added AS (
    SELECT 'item' AS feed, batch_id, count(*) AS history_rows FROM ingest_item_feed GROUP BY batch_id
    UNION ALL
    SELECT 'threshold', batch_id, count(*) FROM ingest_threshold_feed GROUP BY batch_id
)
SELECT feed, batch_id, count(*) AS messages, count(reason) AS rejected, coalesce(max(history_rows), 0) AS history_rows,
    messages - rejected AS csv_rows, messages - rejected AS xml_rows
FROM checked_messages LEFT JOIN added USING (feed, batch_id)
GROUP BY feed, batch_id
