"""Exact quantiles computed without collecting a group's values in a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.operators.windows import group_sum, apply_blockwise_window, running_sum


def exact_quantiles(
    df: DataFrame,
    group_by: Sequence[str],
    column: str,
    quantiles: Mapping[str, float],
    weight: str = "1",
) -> DataFrame:
    """Compute ``n_values`` and one column per entry in ``quantiles`` (e.g. ``{"median": 0.5}``) for each group.

    Quantile p is linearly interpolated at zero-based position p * (n - 1) in the sorted non-null
    values. Each row represents ``weight`` occurrences of its value. The ``group_by`` columns must not
    be null. Values are aggregated into a histogram, whose cumulative counts locate the positions.
    """
    histogram = (
        df.filter(f"{column} IS NOT NULL")
        .groupBy(*group_by, column)
        .agg(F.expr(f"sum({weight}) AS copies"))
    )
    # Log-scale blocks each span 0.1% of their values' magnitude, regardless of unit or sign.
    block_expr = f"coalesce(floor(1000 * signum({column}) * log1p(abs({column} * 1e9D))), 0) AS block"
    cumulative_counts = apply_blockwise_window(
        histogram.selectExpr("*", block_expr),
        group_by,
        [column],
        reach=running_sum("copies"),
        n_values=group_sum("copies"),
    )

    def build_value_expr(position: str) -> str:
        return f"double(max({column}) FILTER (WHERE reach - copies <= {position}))"

    def build_quantile_expr(p: float) -> str:
        position = f"({p!r}D * (n_values - 1))"
        lower = build_value_expr(f"floor({position})")
        upper = build_value_expr(f"ceil({position})")
        return f"{lower} + ({upper} - {lower}) * ({position} - floor({position}))"

    return cumulative_counts.groupBy(*group_by, "n_values").agg(
        *(
            F.expr(f"{build_quantile_expr(p)} AS {name}")
            for name, p in quantiles.items()
        )
    )
