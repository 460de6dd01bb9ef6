"""Audit reports on ownership, sharing and storage."""
