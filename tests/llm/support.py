"""Builders for small document and page DataFrames. All test texts, names, questions and hosts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df, collect_records

# Column names the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = """doc row spans kept size copies lot host path rule verdict digest tokens hash position class weight
    edits tree payload original n_words findings license target source_key epoch _salt a.b""".split()


def prose(n_words: int, seed: object) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=6)) for _ in range(n_words)
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, source])`` rows, adding extra columns to expose name collisions."""
    return _add_conflicting_columns(
        create_df(spark, "doc_id bigint, text string, source string", rows)
    )


def pages(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return _add_conflicting_columns(
        create_df(spark, "page_id bigint, url string, html string", rows)
    )


def collect_by_id(df: DataFrame) -> dict[int, dict]:
    """Collect rows into a dict keyed by the first column."""
    return {next(iter(row.values())): row for row in collect_records(df)}


def _add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS))
