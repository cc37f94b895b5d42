SELECT * EXCLUDE (received_at) FROM decoded
