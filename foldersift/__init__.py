"""Audit the metadata of a cloud file store with Apache Spark."""
