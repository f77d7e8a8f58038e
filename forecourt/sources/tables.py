"""Read and validate the input tables of jobs and queries."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from forecourt.concurrency import run_in_parallel
from forecourt.session import prepare_session
from forecourt.sources.parquet import find_table
from forecourt.sources.schemas import Table
from forecourt.sources.sizes import spread
from forecourt.sources.store import Store

# (file type, declared type) pairs that the Parquet reader converts losslessly.
_COMPATIBLE_TYPE_PAIRS = {
    ("int", "bigint"),
    ("float", "double"),
    ("timestamp_ntz", "timestamp"),
}


def read_table(
    spark: SparkSession, data_dir: str, table: Table, matching: DataFrame | None = None
) -> DataFrame:
    """Read a table from a data directory or store, optionally filtered by key. A missing table reads as empty."""
    return Store(prepare_session(spark), data_dir, start_from=data_dir).read(
        table, matching
    )


def read_repartitioned(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table with enough partitions to use all cores for downstream parsing or cleaning."""
    return spread(read_table(spark, data_dir, table), *table.key)


def validate_input_schemas(spark: SparkSession, data_dir: str, *tables: Table) -> None:
    """Raise ``SchemaError`` if a table's files have a missing column or an incompatible type.

    Reading with a declared schema would silently fill a missing column with nulls.
    """

    def validate_table(table: Table) -> None:
        if path := find_table(spark, data_dir, table):
            validate_parquet_schema(spark, path, table)

    run_in_parallel(spark, *(partial(validate_table, table) for table in tables))


def validate_parquet_schema(spark: SparkSession, path: str, table: Table) -> None:
    """Raise ``SchemaError`` unless the Parquet files under ``path`` are compatible with the table's schema."""
    actual_types = dict(spark.read.parquet(path).dtypes)
    table.check(
        {
            name: (
                expected_type
                if (actual_types[name], expected_type) in _COMPATIBLE_TYPE_PAIRS
                else actual_types[name]
            )
            for name, expected_type in table.types.items()
            if name in actual_types
        }
    )
