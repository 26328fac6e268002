"""Reusable DataFrame transformations for the daily jobs."""
