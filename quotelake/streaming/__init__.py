"""Structured Streaming jobs that incrementally update tables.

Quotes can arrive days late and must still be counted, so no watermark could safely evict per-day,
per-hour or per-quote state. State is therefore kept in the day-partitioned tables themselves, and
each micro-batch reads and rewrites only the affected partitions. Every commit has a load ID derived
from its query and micro-batch, which makes replays after a crash idempotent.
"""
