"""End-to-end jobs that read and write stored tables, invoked by the CLI."""
