"""Deduplication, inserts and upserts by key.

``order_by`` defines "earliest" and "latest"; tied rows must be exact duplicates. The selected row
is kept in full, including nulls. Rows are selected by aggregation, so partial aggregation reduces
a hot key to one row per task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.operators.bloom import STRICT_BITS_PER_KEY, bloom_anti_join, bloom_split
from forecourt.sources.scratch import materialize
from forecourt.sources.sizes import estimate_parquet_bytes, will_be_broadcast


def keep_earliest(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Return the earliest row per key, optionally adding the key's row count as column ``count_as``."""
    return _deduplicate("min_by", df, key, order_by, count_as)


def keep_latest(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Return the latest row per key, optionally adding the key's row count as column ``count_as``."""
    return _deduplicate("max_by", df, key, order_by, count_as)


def find_new_rows(
    existing: DataFrame, batch: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the earliest row for each key in ``batch`` that is not in ``existing``."""
    return keep_earliest(batch, key, order_by).join(existing, list(key), "left_anti")


def upsert_rows(
    existing: DataFrame,
    changes: DataFrame,
    key: Sequence[str],
    apply_layout: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Upsert ``changes`` into ``existing``. ``changes`` must have one row per key and is read more than once.

    Unchanged rows are not shuffled, except for false positives from a Bloom filter on the changed keys.
    Only those rows and the changes are passed to ``apply_layout``, which may shuffle them.
    """
    changed_keys = changes.select(*key)
    affected_rows = changes.select(existing.columns)
    # A table written only by a stream consists entirely of changes, so there are no base rows to filter.
    if will_be_broadcast(changed_keys) or not estimate_parquet_bytes(existing):
        unaffected_rows = bloom_anti_join(existing, changed_keys)
    else:
        possible_matches, unaffected_rows = bloom_split(
            existing, changed_keys, STRICT_BITS_PER_KEY
        )
        affected_rows = affected_rows.union(
            bloom_anti_join(possible_matches, changed_keys)
        )
    return unaffected_rows.union(
        apply_layout(affected_rows) if apply_layout else affected_rows
    )


def insert_new(
    existing: DataFrame, batch: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Insert new keys (first write wins). Existing rows are unchanged, and later values never fill earlier nulls."""
    return existing.union(
        find_new_rows(existing, batch, key, order_by).select(existing.columns)
    )


def upsert(
    existing: DataFrame, batch: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Upsert the batch's latest row per key (last write wins). Incoming nulls overwrite existing values."""
    return upsert_rows(existing, materialize(keep_latest(batch, key, order_by)), key)


def _deduplicate(
    agg_func: str,
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    count_as: str | None,
) -> DataFrame:
    value_columns = [column for column in df.columns if column not in key]
    deduplicated = df.groupBy(*key).agg(
        F.expr(
            f"{agg_func}(struct({', '.join(value_columns)}), struct({', '.join(order_by)})) AS winner"
        ),
        F.expr("count(*) AS n_rows"),
    )
    output_columns = [
        column if column in key else f"winner.{column}" for column in df.columns
    ]
    return deduplicated.selectExpr(
        *output_columns, *([f"n_rows AS {count_as}"] if count_as else [])
    )
