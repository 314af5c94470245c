"""Structured Streaming jobs over landing folders: exactly-once file
ingestion, event-time windows with a lateness bound, stream-static consent
joins and a current-user table that every batch is merged into."""
