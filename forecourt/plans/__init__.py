"""Named queries: functions that take ``(spark, data_dir)`` and compute one result from a data directory.

Queries never modify the directory. A query that wraps a job runs it against a temporary store,
which is seeded from the directory's tables and discarded when the application exits. Each topic
also has ``.sql`` files with equivalent DuckDB queries; see :mod:`forecourt.plans.cross_check`.
"""
