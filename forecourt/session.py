"""Create and configure a Spark session for this workload."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# The defaults assume small rows. With pages or documents, each task and Python worker would hold hundreds of megabytes.
BATCH_SIZE_CONF = {
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
}

# A task that writes to at most this many buckets keeps one file open per bucket, which avoids a sort.
FILE_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "32"}

# Performance tuning only; these settings do not affect results.
TUNING_CONF = {
    # The JVM does not JIT-compile larger methods, so wide projections run faster when split.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Splitting a skewed join key is worth an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# These take effect only at session startup. They reduce the fixed overhead of a job's many small steps.
STARTUP_CONF = {
    "spark.ui.enabled": "false",
    # Avoid recompiling generated code for each stream or after eviction from the default 100-entry cache.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Avoid inspecting the Python stack for every column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with ``settings``. Tuning defaults never override them or the cluster config."""
    spark = (
        SparkSession.builder.appName("forecourt")
        .config(map={**STARTUP_CONF, **(settings or {})})
        .getOrCreate()
    )
    set_defaults(spark, TUNING_CONF)
    return prepare_session(spark)


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply the settings the library requires on any session. Entry points call this when opening their input.

    Valid JSON may contain duplicate keys, which Spark rejects unless configured to keep the last value.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    set_defaults(spark, BATCH_SIZE_CONF | FILE_WRITER_CONF)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def set_defaults(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    """Apply the settings that are not already set on the session and return their keys."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys
