"""Data sources and sinks: stored tables, CSV exports, topics and result tables."""
