SELECT feed, lag(received_at) OVER (PARTITION BY feed ORDER BY received_at) AS silent_from, received_at AS silent_until,
    epoch_us(silent_until) - epoch_us(silent_from) AS pause_us
FROM checked_messages
QUALIFY pause_us > 25000000
