"""Scheduled jobs for ingestion, auditing, refresh, compaction and repair."""
