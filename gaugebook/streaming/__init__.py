"""Structured Streaming jobs that incrementally update tables as files land.

Data for any past date can be revised, so watermarks cannot be used to evict state. Fixed-size state
per key is kept in Spark's state store. State that grows over time is kept in change logs, and each
micro-batch shuffles only the affected keys. In both cases a micro-batch writes only changed rows, and
results are unaffected by arrival order or replays.
"""
