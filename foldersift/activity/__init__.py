"""Analyses of the audit log."""
