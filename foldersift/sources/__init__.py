"""I/O for external systems: file systems, databases and the listing service."""
