SELECT topic_partition, topic_offset, received_at, decode(payload) AS payload FROM topic_messages
