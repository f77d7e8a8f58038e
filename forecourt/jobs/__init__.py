"""Batch entry points that read inputs, update the store and report metrics.

A job takes a data directory, ``input_dir``, and a ``store_dir``. Tables missing from the store are
initialized from the data directory when available. Every job is idempotent: rerunning it after an
interruption, or on the same input, produces the same tables.
"""
