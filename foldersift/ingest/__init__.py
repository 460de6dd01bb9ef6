"""Ingest raw listing pages into the four catalog tables."""
