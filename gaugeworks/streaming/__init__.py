"""Structured Streaming jobs that consume the topic.

Each `start_*` function takes a stream of messages and a folder for its checkpoint and result
table. When restarted with the same folder, a job resumes from its checkpoint. With
`trigger=None`, it processes all available messages and then stops.
"""
