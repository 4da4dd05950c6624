"""Streaming tables that are updated incrementally as extract files arrive.

HR rows may be entered years after their effective date, so these streams use no watermark and never drop
late data. Without a watermark, Spark's state store would grow without bound. State is therefore kept in
partitioned Parquet tables, which each micro-batch updates idempotently so that replays are safe.
Every stream resumes from its checkpoint.
"""
