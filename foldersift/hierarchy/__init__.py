"""Folder graph operations: paths, subtree aggregation and inheritance."""
