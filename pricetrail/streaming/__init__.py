"""Structured Streaming jobs that update tables incrementally as files arrive.

No job sets a watermark, because late data must never be dropped. Every write is labelled with
its batch ID, so replaying a batch after a restart is idempotent.
"""
