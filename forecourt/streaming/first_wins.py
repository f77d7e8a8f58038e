"""Stateful streaming deduplication: append the first row for each new key without reading the target table.

Spark's state store tracks every key in the table and its occurrence count. A key is new if all its
occurrences so far are in the current micro-batch. The state holds only keys and counts, which are
partially aggregated before the shuffle, so a key that appears on every page does not cause skew.

The state is seeded with the table's keys when the stream first starts, and reseeded only if another job
has modified the table since the stream's last write. Each write records its batch ID, so replays are idempotent.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from forecourt.sources.filesystem import Location
from forecourt.sources.schemas import Table
from forecourt.sources.scratch import materialize
from forecourt.sources.store import Store
from forecourt.streaming.runner import Pace, get_checkpoint_dir, start


def start_dedup_stream(
    df: DataFrame,
    keys_df: DataFrame,
    order_by: Sequence[str],
    store: Store,
    table: Table,
    trigger: Pace,
) -> StreamingQuery:
    """Start or resume deduplicating the stream ``df``, which has the table and ``order_by`` columns, into ``table``.

    ``keys_df`` is a stream from the same source with only the key of each row. The first row by
    ``order_by`` is kept within a micro-batch, and earlier micro-batches take precedence. Keys are never
    evicted from the state, so a row that another job deletes from the table is not reinserted.
    """
    query_name = f"new_{table.name}"
    checkpoint_dir = get_checkpoint_dir(store, query_name)
    stream_id = _get_or_create_stream_id(
        Location(store.spark, f"{checkpoint_dir}/stream_id")
    )

    def get_last_committed_batch_id() -> int | None:
        """Return the batch ID if this stream made the latest commit (so the state has all keys), otherwise None."""
        note = store.manifest(table).note or {}
        return note["batch"] if note.get("stream") == stream_id else None

    @cache
    def seed_state(_version: int) -> None:
        store.read(table).select(*table.key).write.mode("append").parquet(
            f"{checkpoint_dir}/stored_keys"
        )

    if get_last_committed_batch_id() is None:
        seed_state(store.manifest(table).version)
    stored_keys_df = store.spark.readStream.schema(keys_df.schema).parquet(
        f"{checkpoint_dir}/stored_keys"
    )
    key_counts_df = (
        keys_df.selectExpr("*", "false AS is_stored")
        .union(stored_keys_df.selectExpr("*", "true"))
        .groupBy(*table.key)
        .agg(F.expr("count(*) AS n_sightings"), F.expr("any(is_stored) AS is_stored"))
        .filter("NOT is_stored")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # This also updates the state store, so it must run even if the batch is already committed.
        new_records_df = materialize(
            _get_first_records_for_new_keys(batch_df, table, order_by), store.spark
        )
        last_batch_id = get_last_committed_batch_id()
        note = {"stream": stream_id, "batch": batch_id}
        if last_batch_id is None:
            # This batch may have been planned before the state was seeded, so deduplicate against the table.
            seed_state(store.manifest(table).version)
            store.append_missing(table, new_records_df, note)
        elif last_batch_id < batch_id:
            store.append(table, new_records_df, note)

    return start(
        df.unionByName(key_counts_df, allowMissingColumns=True),
        process_batch,
        store,
        query_name,
        trigger,
        numbered=True,
    )


def _get_or_create_stream_id(id_file: Location) -> str:
    """Return an ID with the same lifetime as the stream's checkpoint, and therefore its state and batch IDs."""
    if not id_file.exists():
        id_file.publish(uuid.uuid4().hex.encode())
    return id_file.read_text()


def _get_first_records_for_new_keys(
    batch_df: DataFrame, table: Table, order_by: Sequence[str]
) -> DataFrame:
    first_record_expr = (
        f"min_by(struct({', '.join(table.columns)}), struct({', '.join(order_by)}))"
    )
    per_key_df = batch_df.groupBy(*table.key).agg(
        F.expr(f"{first_record_expr} FILTER (WHERE n_sightings IS NULL) AS first"),
        F.expr("count_if(n_sightings IS NULL) = max(n_sightings) AS is_unseen"),
    )
    return per_key_df.filter("is_unseen").select("first.*")
