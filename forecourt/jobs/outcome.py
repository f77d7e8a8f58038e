"""Shared job helpers for opening the store and reporting results."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from forecourt.operators.reports import combine_aggregates
from forecourt.sources.schemas import Table
from forecourt.sources.store import Store
from forecourt.sources.tables import validate_input_schemas

logger = logging.getLogger("forecourt")


class JobResult(NamedTuple):
    """A job's main output table, read back from the store, and its summary metrics."""

    rows: DataFrame
    figures: dict[str, float]


def open_store(
    spark: SparkSession,
    input_dir: str,
    store_dir: str,
    *input_tables: Table,
    run_name: str | None = None,
) -> Store:
    """Validate a job's input schemas before anything is written, then open its store."""
    validate_input_schemas(spark, input_dir, *input_tables)
    return Store(spark, store_dir, start_from=input_dir, run_name=run_name)


def report_job_result(
    title: str, result_df: DataFrame, *aggregates: DataFrame, **extra_metrics: float
) -> JobResult:
    """Collect the single-row ``aggregates``, log them with ``extra_metrics`` and return the job result."""
    metrics = {
        **extra_metrics,
        **(combine_aggregates(*aggregates).first().asDict() if aggregates else {}),
    }
    logger.info(
        "%s: %s", title, ", ".join(f"{name}={value}" for name, value in metrics.items())
    )
    return JobResult(result_df, metrics)
