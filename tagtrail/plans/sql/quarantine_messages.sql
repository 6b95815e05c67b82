SELECT feed, msg_id, reason, body FROM checked_messages WHERE reason IS NOT NULL
