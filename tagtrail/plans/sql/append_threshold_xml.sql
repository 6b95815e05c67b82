SELECT * EXCLUDE (file_id) FROM read_threshold_xml
UNION ALL
SELECT * EXCLUDE (msg_id, received_at) FROM parse_threshold_events
