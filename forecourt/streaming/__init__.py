"""Structured Streaming entry points that update the store as files arrive from the crawler.

Each stream monitors ``<inbox_dir>/<table>.parquet/`` and keeps its checkpoint in the store.
Micro-batch writes are idempotent, so restarts, retries and duplicate deliveries are safe.
Late-arriving rows are never dropped.
"""
