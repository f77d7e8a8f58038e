"""Helpers for applying Python functions to a DataFrame in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forecourt.shipping import ship_library

# Vectorized code needs a few dozen bytes of working memory per byte of text, and is fastest within the CPU cache.
BATCH_BYTES = 1024 * 1024

# A mapping of column names to lists or arrays, or a list of rows.
Columns = Mapping[str, object] | list[dict]


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to batches of consecutive rows that hold about ``BATCH_BYTES`` of text, or one longer text."""
    return map_partitions(df, lambda batches: map(func, batches), schema)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Like :func:`map_batches`, for a ``func`` that keeps state across the batches of a partition."""
    arrow_schema = _prepare_arrow_schema(df, schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(
            sub_batch for batch in batches for sub_batch in _pieces(batch)
        ):
            build_batch = (
                pa.RecordBatch.from_pylist
                if isinstance(columns, list)
                else pa.RecordBatch.from_pydict
            )
            yield build_batch(columns, arrow_schema)
        pa.default_memory_pool().release_unused()  # Reused workers would otherwise retain their peak memory

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame, keys: list[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each group of rows. The caller must ensure that each group fits in memory."""
    arrow_schema = _prepare_arrow_schema(df, schema)
    return df.groupBy(*keys).applyInArrow(
        lambda group: pa.Table.from_pydict(func(group), arrow_schema), schema
    )


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    func: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Like :func:`map_groups`, for two DataFrames cogrouped by ``keys``. Either side may be empty."""
    arrow_schema = _prepare_arrow_schema(left, schema)
    cogrouped = left.groupBy(*keys).cogroup(right.groupBy(*keys))
    return cogrouped.applyInArrow(
        lambda lhs, rhs: pa.Table.from_pydict(func(lhs, rhs), arrow_schema), schema
    )


def sum_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], np.ndarray],
    size: int,
    dtype: type = int,
) -> np.ndarray:
    """Return the element-wise sum of the arrays of length ``size`` that ``func`` returns for each batch.

    Each task computes a partial sum, and Spark aggregates these by position. ``dtype`` is int or float;
    int totals are exact and are returned as arbitrary-precision Python integers.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        totals = sum(map(func, batches), np.zeros(size, dtype))
        yield {"position": np.flatnonzero(totals), "value": totals[totals != 0]}

    partial_type, total_type = (
        ("bigint", "decimal(38, 0)") if dtype is int else ("double", "double")
    )
    partials = map_partitions(df, sum_partition, f"position int, value {partial_type}")
    sums = (
        partials.groupBy("position")
        .agg(F.sum(F.col("value").cast(total_type)).alias("value"))
        .toArrow()
    )
    totals = np.zeros(size, object if dtype is int else float)
    totals[sums["position"].to_numpy()] = list(map(dtype, sums["value"].to_pylist()))
    return totals


def _prepare_arrow_schema(df: DataFrame, schema: str) -> pa.Schema:
    ship_library(df.sparkSession)
    return to_arrow_schema(StructType.fromDDL(schema))


def _pieces(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    sizes = np.zeros(len(batch), np.int64)
    for column in batch.columns:
        if column.type in (
            pa.string(),
            pa.large_string(),
            pa.binary(),
            pa.large_binary(),
        ):
            sizes += pc.binary_length(column).fill_null(0).to_numpy()
    _, starts, lengths = np.unique(
        (sizes.cumsum() - sizes) // BATCH_BYTES, return_index=True, return_counts=True
    )
    return map(batch.slice, starts, lengths)
