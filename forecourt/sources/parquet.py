"""Read and write plain Parquet tables, each a file or directory named ``<table>.parquet`` in a data directory."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from forecourt.sources.filesystem import Location
from forecourt.sources.schemas import Table


def find_table(spark: SparkSession, data_dir: str, table: Table) -> str | None:
    """Return the table's URI, or None if it is absent. A missing ``data_dir`` is an error, not empty data."""
    location = Location(spark, f"{data_dir}/{table.name}.parquet")
    if location.exists():
        return location.uri
    if not Location(spark, str(data_dir)).exists():
        raise FileNotFoundError(f"no such data folder: {data_dir}")
    return None


def read_parquet(spark: SparkSession, table: Table, *paths: str) -> DataFrame:
    """Read ``paths`` with the table's declared schema. Return an empty DataFrame if no paths are given."""
    df = spark.read.schema(table.schema).parquet(*paths)
    # A provably empty relation lets the optimizer eliminate joins against it.
    return df if paths else df.filter("false")


def write_parquet(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] | None = None,
    options: Mapping[str, str] | None = None,
) -> None:
    """Write to a new directory. It is only read after this returns, so no ``_SUCCESS`` marker is needed."""
    writer = df.write.options(
        **{
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
            **(options or {}),
        }
    )
    writer.parquet(path, partitionBy=partition_by)
