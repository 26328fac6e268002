"""Batch jobs. Each reads its input, applies operators and publishes tables in a store."""
