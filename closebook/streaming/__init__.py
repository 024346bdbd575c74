"""Structured Streaming jobs that incrementally update tables as files arrive.

Market data is corrected weeks after the fact, so the streams use no watermark and never drop late rows. Each job's
merge is independent of delivery order and micro-batch boundaries. Replaying a batch after a crash is idempotent: rows
are upserted by key, and rows with running counts record the last batch that incremented them.
"""
