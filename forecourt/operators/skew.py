"""Salted joins that keep partitions balanced when join keys are skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.sources.sizes import will_be_broadcast

ROWS_PER_SALT = 100_000
MAX_SALTS = 4_096
MAX_HOT_KEYS = 10_000


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
    rows_per_salt: int = ROWS_PER_SALT,
    bulky: str | None = None,
) -> DataFrame:
    """Compute ``rows.join(lookup, on, how)`` for an inner or left join with a skewed left side.

    If ``lookup`` is small enough for Spark to broadcast, ``rows`` is not shuffled. Otherwise, rows
    with a hot key are salted by a hash of ``spread_by``, and the matching lookup row is replicated
    for each salt. This broadcasts a key hash and salt count for up to ``MAX_HOT_KEYS`` of the most
    frequent keys; any key beyond that limit has less than ``1 / MAX_HOT_KEYS`` of the rows. Salting
    also reads ``rows`` twice, so it should be a scan or materialized. ``bulky`` names a column of
    ``lookup`` that is much larger in memory than on disk.
    """
    if will_be_broadcast(lookup, bulky):
        return rows.join(lookup, list(on), how)
    # A left join cannot broadcast its left side, but a small key set can prefilter the right side without a shuffle.
    if will_be_broadcast(join_keys := rows.select(*on)):
        lookup = lookup.join(join_keys, list(on), "left_semi")

    key_hash = F.xxhash64(*on).alias("_key_hash")
    hot_keys = F.broadcast(
        rows.groupBy(key_hash)
        .count()
        .filter(f"count > {rows_per_salt}")
        .orderBy(F.desc("count"), "_key_hash")
        .limit(MAX_HOT_KEYS)
        .selectExpr(
            "_key_hash", f"least(ceil(count / {rows_per_salt}), {MAX_SALTS}) AS _salts"
        )
    )

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        with_salt_counts = df.select("*", key_hash).join(hot_keys, "_key_hash", "left")
        return with_salt_counts.selectExpr(*df.columns, f"{salt_expr} AS _salt")

    salted_rows = add_salt(
        rows, f"pmod(xxhash64({', '.join(spread_by)}), coalesce(_salts, 1))"
    )
    replicated_lookup = add_salt(
        lookup, "explode(sequence(0L, coalesce(_salts, 1) - 1))"
    )
    return salted_rows.join(replicated_lookup, [*on, "_salt"], how).drop("_salt")


def with_group_aggregates(
    rows: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    *aggregates: str,
    having: str = "true",
) -> DataFrame:
    """Add each group's ``aggregates`` to its rows, keeping only groups that satisfy ``having``.

    Uses a salted join because a window would process each group in one task. ``rows`` should be a scan or materialized.
    """
    return salted_join(
        rows,
        rows.groupBy(*on).agg(*map(F.expr, aggregates)).filter(having),
        on,
        spread_by,
        "inner",
    )
