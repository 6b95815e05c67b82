SELECT * EXCLUDE (file_id) FROM read_item_xml
UNION ALL
SELECT * EXCLUDE (msg_id, received_at) FROM parse_item_events
