"""Helpers for reading an inbox as a stream and committing its micro-batches to the store."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from forecourt.session import is_local, prepare_session, set_defaults
from forecourt.sources.filesystem import Location
from forecourt.sources.parquet import find_table
from forecourt.sources.schemas import Table
from forecourt.sources.scratch import scratch_scope
from forecourt.sources.store import Store

_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@dataclass(frozen=True)
class Pace:
    """Stream trigger settings: run every ``interval`` or, if unset, process all available data and stop.

    Each micro-batch reads at most ``max_files`` new files per inbox, oldest first.
    """

    interval: str | None = None
    max_files: int | None = None


AVAILABLE_NOW = Pace()


def read_inbox_stream(
    spark: SparkSession, inbox_dir: str, table: Table, trigger_config: Pace
) -> DataFrame:
    """Stream a table's incoming Parquet files using its declared schema. The inbox may be empty."""
    source_dir = Location(spark, f"{inbox_dir}/{table.name}.parquet")
    if not find_table(spark, inbox_dir, table):
        source_dir.make_folder()
    reader = prepare_session(spark).readStream.schema(table.schema)
    if trigger_config.max_files:
        reader = reader.option("maxFilesPerTrigger", trigger_config.max_files)
    return reader.parquet(source_dir.uri)


def get_checkpoint_dir(store: Store, name: str) -> str:
    return f"{store.root}/_progress/{name}"


def start(
    df: DataFrame,
    write_batch: Callable[..., None],
    store: Store,
    name: str,
    trigger_config: Pace,
    numbered: bool = False,
) -> StreamingQuery:
    """Start or resume the stream ``name``, passing each micro-batch's new or updated rows to ``write_batch``.

    If ``numbered`` is true, ``write_batch`` also receives the batch ID, which is stable across replays.
    """
    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(store.spark):
            write_batch(*((batch_df, batch_id) if numbered else (batch_df,)))

    # A streaming query copies the session config at startup, so the config can be restored afterwards.
    applied_defaults = set_defaults(
        df.sparkSession, _get_state_store_config(df.sparkSession)
    )
    try:
        return (
            df.writeStream.outputMode("update")
            .option("checkpointLocation", get_checkpoint_dir(store, name))
            .trigger(**trigger)
            .foreachBatch(process_batch)
            .start()
        )
    finally:
        for key in applied_defaults:
            df.sparkSession.conf.unset(key)


def _get_state_store_config(spark: SparkSession) -> dict[str, str]:
    """Return RocksDB settings. State never expires, so it needs disk storage and changelog checkpointing."""
    config = {
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    if is_local(spark):
        # Each partition has its own RocksDB instance, and the default of 200 overloads a single machine.
        config["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return config
