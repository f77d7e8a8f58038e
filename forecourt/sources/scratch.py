"""Intermediate results in the cluster's shared folder, where they outlive any executor.

Each application makes a folder of its own under ``spark.checkpoint.dir`` and removes it when it ends.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, wraps

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from forecourt.session import is_local
from forecourt.sources.filesystem import TemporaryFolder
from forecourt.sources.parquet import write_parquet

_scope: ContextVar[TemporaryFolder | None] = ContextVar("scratch_scope", default=None)


def scratch_path(spark: SparkSession, label: str) -> str:
    """A path that nothing uses yet. It lasts as long as the enclosing :func:`scratch_scope` or the application."""
    scope = _scope.get()
    return (
        f"{scope.uri}/{label}-{uuid.uuid4().hex}"
        if scope
        else application_path(spark, label)
    )


def application_path(spark: SparkSession, label: str) -> str:
    """A path that nothing uses yet and that lasts as long as the application."""
    return f"{_application_folder(spark.sparkContext, _shared_folder(spark)).uri}/{label}-{uuid.uuid4().hex}"


def scratch_folder(spark: SparkSession, label: str) -> TemporaryFolder:
    """A new folder that lasts until the caller removes it or the application ends."""
    return TemporaryFolder(
        spark, _application_folder(spark.sparkContext, _shared_folder(spark)).uri, label
    )


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Compute ``rows`` once and continue from the written copy, in the session ``spark`` if given.

    Besides cutting the lineage, the copy gives the optimizer a true size to choose joins by and
    lets every later reader prune columns.
    """
    path = scratch_path(rows.sparkSession, "rows")
    write_parquet(rows, path)
    return (spark or rows.sparkSession).read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Discard what is materialized within the block at its end, so that a stream does not pile it up."""
    folder = scratch_folder(spark, "scope")
    outer = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(outer)
        folder.remove()


def keeps_only_result(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate an operator of many steps: its result is materialized, and what it wrote on the way is discarded."""

    @wraps(operator)
    def run(rows: DataFrame, *arguments, **options) -> DataFrame:
        spark = rows.sparkSession
        path = scratch_path(spark, operator.__name__.strip("_"))
        with scratch_scope(spark):
            result = operator(rows, *arguments, **options)
            write_parquet(result, path)
        return spark.read.schema(result.schema).parquet(path)

    return run


def _shared_folder(spark: SparkSession) -> str:
    if (
        folder := spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    ):
        return folder
    if is_local(spark):
        return f"file://{tempfile.gettempdir()}"
    raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")


@cache
def _application_folder(context: SparkContext, shared_folder: str) -> TemporaryFolder:
    folder = TemporaryFolder(context, shared_folder, "forecourt")
    folder.remove_at_exit()
    return folder
