"""Partitioning and broadcast decisions based on the optimizer's DataFrame size estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Spark's minimum file split size is 4 MB, which is far too coarse for compressed pages.
_MIN_BYTES_PER_CORE = 2 * 1024 * 1024


def spread(
    df: DataFrame, *partition_cols: str, as_large_as: DataFrame | None = None
) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work. Large inputs are not shuffled.

    A streaming DataFrame has no size estimate, so pass ``as_large_as`` to use that of a batch DataFrame.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    n_bytes = _estimate_size_bytes(df if as_large_as is None else as_large_as)
    return (
        df.repartition(parallelism, *partition_cols)
        if n_bytes < parallelism * _MIN_BYTES_PER_CORE
        else df
    )


def will_be_broadcast(df: DataFrame, large_text_col: str | None = None) -> bool:
    """Whether ``rows`` is within ``spark.sql.autoBroadcastJoinThreshold``.

    The optimizer goes by compressed files. Where that looks small enough, a ``bulky`` text column is measured.
    """
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    if _estimate_size_bytes(df) > threshold:
        return False
    return (
        not large_text_col
        or df.selectExpr(f"coalesce(sum(octet_length({large_text_col})), 0)").first()[0]
        <= threshold
    )


def estimate_parquet_bytes(df: DataFrame) -> int:
    """Estimate the Parquet size of ``df``, capped at its total input size as the optimizer multiplies sizes at joins."""
    leaves = _get_optimized_plan(df).collectLeaves()
    return min(
        _estimate_size_bytes(df),
        sum(_get_plan_size_bytes(leaves.apply(i)) for i in range(leaves.size())),
    )


def _estimate_size_bytes(df: DataFrame) -> int:
    return _get_plan_size_bytes(_get_optimized_plan(df))


def _get_optimized_plan(df: DataFrame):
    return df._jdf.queryExecution().optimizedPlan()


def _get_plan_size_bytes(plan) -> int:
    return int(str(plan.stats().sizeInBytes()))
