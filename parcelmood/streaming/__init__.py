"""Structured Streaming jobs for delivery ingestion, request scoring and service monitoring."""
