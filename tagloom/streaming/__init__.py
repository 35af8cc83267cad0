"""Structured Streaming versions of ingestion, auditing, tagging and monitoring."""
