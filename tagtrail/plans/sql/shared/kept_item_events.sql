-- The item history after ingest. Stored rows have no msg_id and received_at.
SELECT *
FROM (SELECT * FROM item_event_hist UNION ALL BY NAME SELECT * FROM parse_item_events)
QUALIFY row_number() OVER (PARTITION BY epc_nbr, obsv_time ORDER BY received_at NULLS FIRST, msg_id) = 1
