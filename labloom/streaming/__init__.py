"""Serving jobs implemented as Structured Streaming queries over file sources.

The queries use no watermarks, so late rows are never dropped. Per-row state is stored in tables
rather than Spark's state store, which would otherwise grow without bound.
"""
