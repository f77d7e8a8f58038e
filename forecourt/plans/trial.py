"""A temporary store and a fixed parse time that make named queries reproducible."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import SparkSession

from forecourt.sources.scratch import scratch_path

# Jobs timestamp rows with the current time by default; named queries always use this fixed value.
PARSE_TIME = datetime(2025, 5, 10, tzinfo=timezone.utc)


def create_temp_store(spark: SparkSession) -> str:
    """Return the path of a new, empty store scoped to the application's lifetime."""
    return scratch_path(spark, "store")
