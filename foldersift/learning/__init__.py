"""Models trained on the catalog and the audit log."""
