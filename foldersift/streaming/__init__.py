"""Structured Streaming jobs over incoming listing pages and audit entries."""
