"""Summary counts for stored tables and loads."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def combine_aggregates(*aggregates: DataFrame) -> DataFrame:
    """Combine several single-row aggregates into one row so that Spark computes them in one query."""
    unioned = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), aggregates
    )
    return unioned.selectExpr(
        *(f"max({column}) AS {column}" for column in unioned.columns)
    )


def frontier_stats(frontier: DataFrame) -> DataFrame:
    return frontier.selectExpr(
        "count(*) AS urls_known", "count_if(NOT fetched) AS urls_pending"
    )


def dataset_stats(listings: DataFrame, frontier: DataFrame) -> DataFrame:
    """Return one row with the ``listings``, ``with_price``, ``urls_known`` and ``urls_pending`` counts."""
    return combine_aggregates(
        listings.selectExpr("count(*) AS listings", "count(price_mad) AS with_price"),
        frontier_stats(frontier),
    )


def search_summary(search_listings: DataFrame) -> DataFrame:
    """Return one row with the ``unique_listings`` and ``with_price`` counts."""
    return search_listings.selectExpr(
        "count(*) AS unique_listings", "count(price_mad) AS with_price"
    )


def parse_yield(pages: DataFrame) -> DataFrame:
    """Count parse outcomes in one row. A null ``listing_id`` means rejected; ``''`` means parsed but not stored."""
    page_counts = pages.groupBy("listing_id").agg(F.expr("count(*) AS n"))
    return page_counts.selectExpr(
        "coalesce(sum(n), 0) AS pages",
        "coalesce(sum(n) FILTER (WHERE listing_id IS NULL), 0) AS rejected",
        "coalesce(sum(n) FILTER (WHERE listing_id IS NOT NULL), 0) AS parsed",
        "coalesce(sum(n) FILTER (WHERE listing_id <> ''), 0) AS stored",
        "count_if(listing_id <> '') AS unique_listings",
    )


def table_summary(df: DataFrame, key: str) -> DataFrame:
    """Return one row with the table's row, distinct key, column and null cell counts."""
    null_count_expr = " + ".join(f"int({column} IS NULL)" for column in df.columns)
    return df.selectExpr(
        "count(*) AS n_rows",
        f"count(DISTINCT {key}) AS n_keys",
        f"{len(df.columns)} AS n_columns",
        f"coalesce(sum({null_count_expr}), 0) AS null_cells",
    )


def hourly_fetch_health(fetch_results: DataFrame) -> DataFrame:
    """Compute response counts and the failure rate per ``hour_start`` from ``status`` and ``succeeded``."""
    hourly_counts = fetch_results.groupBy("hour_start").agg(
        F.expr("count(*) AS n_responses"),
        F.expr("count_if(succeeded) AS n_ok"),
        F.expr("count_if(status IN (403, 429)) AS n_blocked"),
        F.expr("count_if(status BETWEEN 500 AND 599) AS n_server_errors"),
        F.expr("count_if(status IS NULL) AS n_transport_errors"),
    )
    return hourly_counts.selectExpr(
        "*",
        "n_responses - n_ok - n_blocked - n_server_errors - n_transport_errors AS n_other",
        "(n_responses - n_ok) / n_responses AS failure_share",
    )
