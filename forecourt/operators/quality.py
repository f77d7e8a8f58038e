"""Data-quality reports on newly parsed rows and stored tables."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.times import utc_monday
from forecourt.operators.ads import AD_ATTRIBUTES
from forecourt.operators.cards import CARD_ATTRIBUTES, MILEAGE_ATTRIBUTE
from forecourt.operators.merge import keep_latest
from forecourt.sources.scratch import materialize


def count_error_tags(df: DataFrame, source: str, tags: Sequence[str]) -> DataFrame:
    """Count the affected rows and total occurrences in ``parse_errors`` for each of ``tags``."""
    tag_exprs = (
        f"""struct(
            '{tag}' AS tag,
            count(*) AS n_rows,
            count_if(array_contains(parse_errors, '{tag}')) AS tagged_rows,
            coalesce(sum(size(parse_errors) - size(array_remove(parse_errors, '{tag}'))), 0) AS n_tags)"""
        for tag in tags
    )
    return (
        df.selectExpr(f"array({', '.join(tag_exprs)}) AS tags")
        .selectExpr(f"'{source}' AS source", "inline_outer(tags)")
        .selectExpr("*", "try_divide(tagged_rows, n_rows) AS share")
    )


def attribute_drift(cards: DataFrame, ads: DataFrame) -> DataFrame:
    """Report the share of records with each attribute by source and week, and whether it maps to a column.

    Both inputs have one row per record, with ``fetched_at`` and an array of distinct ``attributes``.
    """
    records = cards.selectExpr("'search' AS source", "fetched_at", "attributes").union(
        ads.selectExpr("'detail'", "fetched_at", "attributes")
    )
    # Append a null attribute to every record to compute the totals in the same pass.
    explode_expr = (
        "explode(array_append(coalesce(attributes, array()), NULL)) AS attribute"
    )
    counts = materialize(
        records.selectExpr(
            "source", f"{utc_monday('fetched_at')} AS week", explode_expr
        )
        .groupBy("source", "week", "attribute")
        .agg(F.expr("count(*) AS n_records"))
    )
    totals = counts.filter("attribute IS NULL").selectExpr(
        "source", "week", "n_records AS all_records"
    )
    attribute = F.col("attribute")
    is_mapped = F.when(
        F.col("source") == "search",
        attribute.isin(MILEAGE_ATTRIBUTE, *CARD_ATTRIBUTES.values()),
    )
    is_mapped = is_mapped.otherwise(
        attribute.isin(MILEAGE_ATTRIBUTE, *AD_ATTRIBUTES.values())
    )
    return (
        counts.filter("attribute IS NOT NULL")
        .join(totals, ["source", "week"])
        .select(
            *counts.columns,
            F.expr("n_records / all_records AS share"),
            is_mapped.alias("is_mapped"),
        )
    )


def field_completeness(df: DataFrame, table_name: str) -> DataFrame:
    """Count null, empty and distinct values in a single scan, returning one row per column."""

    def to_comparable_string(column: str, data_type: str) -> str:
        if data_type.startswith("array"):
            return f"IF(array_size({column}) = 0, '', to_json({column}))"
        if data_type == "timestamp":
            return f"string(unix_micros({column}))"
        # Adding zero normalizes -0.0 to 0.0.
        return (
            f"string({column} + 0.0D)" if data_type == "double" else f"string({column})"
        )

    string_exprs = ", ".join(to_comparable_string(*field) for field in df.dtypes)
    column_names_expr = f"array({', '.join(map(repr, df.columns))})"
    value_counts = (
        df.selectExpr(f"posexplode(array({string_exprs})) AS (position, value)")
        .groupBy("position", "value")
        .count()
    )
    # Add a zero-count row per column so that every column is reported even if the table is empty.
    zero_counts = df.sparkSession.range(0, len(df.columns), 1, 1).selectExpr(
        "int(id)", "string(NULL)", "0L"
    )
    return (
        value_counts.union(zero_counts)
        .groupBy("position")
        .agg(
            F.expr("sum(count) AS n_rows"),
            F.expr("sum(IF(value IS NULL, count, 0)) AS n_null"),
            F.expr("sum(IF(value = '', count, 0)) AS n_empty"),
            F.expr("count(value) AS n_distinct"),
        )
        .selectExpr(
            f"'{table_name}' AS table_name",
            f"{column_names_expr}[position] AS column_name",
            "* EXCEPT (position)",
            "try_divide(n_rows - n_null - n_empty, n_rows) AS filled_share",
        )
    )


def preview_upsert(
    existing: DataFrame,
    batch: DataFrame,
    order_by: Sequence[str],
    ignored_columns: Collection[str] = ("url", "scraped_at"),
) -> DataFrame:
    """Dry-run a last-write-wins upsert of ``batch`` and report the effect on each of its listings."""
    compared_columns = sorted(set(existing.columns) - {"listing_id", *ignored_columns})
    struct_expr = f"struct({', '.join(compared_columns)})"
    incoming = batch.selectExpr("listing_id", *order_by, f"{struct_expr} AS new")
    latest = keep_latest(incoming, ["listing_id"], order_by, count_as="n_pages")
    changed_exprs = ", ".join(
        f"IF(old.{column} <=> new.{column}, NULL, '{column}')"
        for column in compared_columns
    )
    nulled_count_expr = " + ".join(
        f"int(old.{column} IS NOT NULL AND new.{column} IS NULL)"
        for column in compared_columns
    )
    action_expr = "CASE WHEN old IS NULL THEN 'inserted' WHEN size(changed_columns) > 0 THEN 'changed' ELSE 'unchanged' END"
    return (
        latest.join(
            existing.selectExpr("listing_id", f"{struct_expr} AS old"),
            "listing_id",
            "left",
        )
        .selectExpr(
            "*",
            f"IF(old IS NULL, array(), array_compact(array({changed_exprs}))) AS changed_columns",
        )
        .selectExpr(
            "listing_id",
            "n_pages",
            f"{action_expr} AS action",
            "changed_columns",
            f"{nulled_count_expr} AS n_erased",
        )
    )


def mileage_unit_check(listings: DataFrame, search_listings: DataFrame) -> DataFrame:
    """Infer whether each listing's ``mileage_raw`` is in km or thousands of km by comparing it with its card."""
    verdict_expr = """CASE
        WHEN mileage_raw IS NULL OR mileage_km IS NULL THEN 'missing'
        WHEN abs(mileage_raw - mileage_km) < 1 THEN 'km'
        WHEN abs(mileage_raw * 1000 - mileage_km) < 1000 THEN 'thousands'
        ELSE 'conflict' END"""
    joined = listings.join(search_listings, "listing_id")
    return joined.selectExpr(
        "listing_id", "mileage_raw", "mileage_km", f"{verdict_expr} AS verdict"
    )
