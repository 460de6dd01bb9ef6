"""Preparing text for training language models: filtering, deduplication, scoring and packing."""
