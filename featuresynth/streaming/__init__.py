"""Structured Streaming versions of the load, feature, redaction and log jobs."""
