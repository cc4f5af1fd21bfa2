"""Structured Streaming jobs: hourly audit counts and the desk-request processor."""
