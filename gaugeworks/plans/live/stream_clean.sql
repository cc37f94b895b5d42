SELECT * EXCLUDE (received_at) FROM live
