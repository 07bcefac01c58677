"""Stored tables maintained incrementally with Structured Streaming.

No watermarks are used, because a result that arrives a year late must still be counted. State holds one row per key
of the output table, never the raw input rows.
"""
