-- The threshold history after ingest. Stored rows have no msg_id and received_at.
SELECT *
FROM (SELECT * FROM threshold_hist UNION ALL BY NAME SELECT * FROM parse_threshold_events)
QUALIFY row_number() OVER (PARTITION BY epc_nbr, observation_time ORDER BY received_at NULLS FIRST, msg_id) = 1
