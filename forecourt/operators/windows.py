"""Window functions that scale to large or skewed groups.

A standard window sorts each group in a single task. Here the sort order is split into contiguous
ranges called *blocks*: one window runs within each block of a group, a second runs over the
per-block aggregates, and the two results are combined. No window partition holds more than one
block of a group's input rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.sources.scratch import materialize

_RUNNING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


class WindowMeasure(NamedTuple):
    """SQL templates for the four steps of a blockwise window function over ``value``."""

    value: str
    within_block: str
    block_summary: str
    across_blocks: str
    combined: str


def running_sum(value: str) -> WindowMeasure:
    """Build a measure for the cumulative sum of a non-null value, including the current row."""
    return _sum_measure(value, _RUNNING_FRAME)


def group_sum(value: str) -> WindowMeasure:
    """Build a measure for the sum of a non-null value over the whole group."""
    return _sum_measure(value, _UNBOUNDED_FRAME)


def previous_non_null(value: str) -> WindowMeasure:
    """Build a measure for the nearest preceding non-null value in the group."""
    return _nearest_non_null_measure(value, "lag", "max_by")


def next_non_null(value: str) -> WindowMeasure:
    """Build a measure for the nearest following non-null value in the group."""
    return _nearest_non_null_measure(value, "lead", "min_by")


def with_range_blocks(df: DataFrame, *order_by: str) -> DataFrame:
    """Range-partition by ``order_by`` into roughly equal blocks and add the partition ID as ``block``.

    Range boundaries are sampled, so the result is materialized to keep them stable across reads and
    retries. Sampling scans ``df`` an extra time, so avoid passing unmaterialized parser output.
    """
    return materialize(
        df.repartitionByRange(*order_by).withColumn("block", F.spark_partition_id())
    )


def apply_blockwise_window(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    **measures: WindowMeasure,
) -> DataFrame:
    """Add one column per measure, equivalent to a window over ``partition_by`` ordered by ``order_by``.

    ``df`` must have a ``block`` column that is non-decreasing in sort order within each group, either
    from :func:`with_range_blocks` or derived from known value ranges. The ``partition_by`` columns
    must not be null.
    """
    block_key = [*partition_by, "block"]
    order_sql = ", ".join(order_by)
    block_window = f"PARTITION BY {', '.join(block_key)} ORDER BY {order_sql}"
    group_window = (
        f"PARTITION BY {', '.join(partition_by)} ORDER BY block"
        if partition_by
        else "ORDER BY block"
    )

    within_exprs = []
    summary_exprs = []
    across_exprs = []
    combined_exprs = []
    for name, measure in measures.items():
        within_col = f"_{name}_inside"
        across_col = f"_{name}_outside"
        within_exprs.append(
            f"{measure.within_block.format(value=measure.value, window=block_window)} AS {within_col}"
        )
        summary_exprs.append(
            f"{measure.block_summary.format(value=measure.value, order=order_sql)} AS {name}"
        )
        across_exprs.append(
            f"{measure.across_blocks.format(value=name, window=group_window)} AS {across_col}"
        )
        combined_exprs.append(
            f"{measure.combined.format(inside=within_col, outside=across_col)} AS {name}"
        )

    across_blocks_df = (
        df.groupBy(*block_key)
        .agg(*map(F.expr, summary_exprs))
        .selectExpr(*block_key, *across_exprs)
    )
    return (
        df.selectExpr("*", *within_exprs)
        .join(across_blocks_df, block_key)
        .selectExpr(*df.columns, *combined_exprs)
    )


def _sum_measure(value: str, frame: str) -> WindowMeasure:
    sum_template = f"sum({{value}}) OVER ({{window}} {frame})"
    return WindowMeasure(
        value,
        sum_template,
        "sum({value})",
        f"{sum_template} - {{value}}",
        "{inside} + {outside}",
    )


def _nearest_non_null_measure(
    value: str, offset_func: str, agg_func: str
) -> WindowMeasure:
    nearest_template = f"{offset_func}({{value}}) IGNORE NULLS OVER ({{window}})"
    boundary_template = (
        f"{agg_func}({{value}}, struct({{order}})) FILTER (WHERE {{value}} IS NOT NULL)"
    )
    return WindowMeasure(
        value,
        nearest_template,
        boundary_template,
        nearest_template,
        "coalesce({inside}, {outside})",
    )
