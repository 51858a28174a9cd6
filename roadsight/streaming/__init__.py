"""Structured Streaming jobs: the clean table, running severity counts, the amended
current reports and daily feed arrivals, each resumable from its checkpoint."""
