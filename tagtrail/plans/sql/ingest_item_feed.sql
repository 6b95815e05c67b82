SELECT * EXCLUDE (msg_id, received_at), floor(epoch(received_at) / 25)::BIGINT AS batch_id FROM kept_item_events
