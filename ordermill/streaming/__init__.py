"""Structured Streaming jobs that incrementally update tables from the feed and landed files.

Orders can arrive arbitrarily late, so there is no watermark to evict state by. Per-order and
per-customer state is therefore kept in the output tables, and Spark's state store holds only a
small set of counters for each load run.
"""
