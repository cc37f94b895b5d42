SELECT topic_partition, topic_offset, bodies.received_at, decode(payload) AS payload_text,
       CASE WHEN coalesce(octet_length(payload), 0) = 0 THEN 'empty'
            WHEN body IS NULL THEN 'malformed'
            WHEN value IS NULL OR isnan(value) THEN 'bad_value'
            ELSE 'bad_time' END AS reason
FROM bodies
JOIN decoded USING (topic_partition, topic_offset)
ANTI JOIN live USING (topic_partition, topic_offset)
