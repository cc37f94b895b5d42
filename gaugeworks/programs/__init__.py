"""The three end-to-end programs: batch reports, the producer and the consumer."""
