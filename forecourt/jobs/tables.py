"""Jobs that import, export, clean and unify whole tables."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, Observation, SparkSession

from forecourt.concurrency import run_in_parallel
from forecourt.jobs.outcome import JobResult, report_job_result
from forecourt.operators import cleaning
from forecourt.operators.reports import table_summary
from forecourt.sources.export import flatten_for_export
from forecourt.sources.schemas import (
    COLLECTION_TABLES,
    LISTINGS,
    SEARCH_LISTINGS,
    Table,
)
from forecourt.sources.sizes import spread
from forecourt.sources.store import Store
from forecourt.sources.tables import validate_input_schemas, read_table

CLEAN_LISTINGS = Table(
    "clean_listings",
    key=("listing_id",),
    schema="""listing_id string, price_mad bigint, brand string, model string, year int, mileage_km bigint,
        fuel string, transmission string, doors int, fiscal_power int, condition string, origin string,
        first_owner boolean, city string, seller_type string, listed_at timestamp, equipment array<string>""",
)
CLEAN_SEARCH_LISTINGS = Table(
    "clean_search_listings",
    key=("listing_id",),
    schema="""listing_id string, price_mad bigint, year int, mileage_km bigint, fuel string,
        transmission string, city string, posted_at timestamp""",
)
UNIFIED_LISTINGS = Table(
    "unified_listings",
    key=("listing_id",),
    schema="""listing_id string, source string, title string, price_mad bigint, year string, fuel string,
        transmission string, city string, seller_type string, brand string, model string,
        mileage_km bigint, category_id string, last_scraped_at timestamp""",
)


def import_tables(spark: SparkSession, input_dir: str, store_dir: str) -> JobResult:
    """Copy both listing tables and the frontier into a store, then read them back and summarize them."""
    validate_input_schemas(spark, input_dir, *COLLECTION_TABLES)

    def import_table(table: Table) -> DataFrame:
        store = Store(spark, store_dir)
        rows_before = store.read(table).count()
        store.write(table, read_table(spark, input_dir, table))
        summary = table_summary(Store(spark, store_dir).read(table), *table.key)
        return summary.selectExpr(
            f"'{table.name}' AS table_name", f"{rows_before}L AS rows_before", "*"
        )

    summaries = run_in_parallel(
        spark, *(partial(import_table, table) for table in COLLECTION_TABLES)
    )
    return report_job_result(
        "tables imported",
        reduce(lambda acc, df: acc.union(df), summaries),
        tables=len(summaries),
    )


def export_flat_tables(
    spark: SparkSession, store_dir: str, export_dir: str, start_from: str | None = None
) -> JobResult:
    """Flatten both listing tables and the frontier, and write them to new Parquet directories under ``export_dir``."""
    store = Store(spark, store_dir, start_from)

    def export_table(table: Table) -> DataFrame:
        flattened = flatten_for_export(store.read(table))
        path = f"{export_dir}/{table.name}"
        flattened.write.parquet(path)
        return spark.read.schema(flattened.schema).parquet(path)

    detail, search, _ = run_in_parallel(
        spark, *(partial(export_table, table) for table in COLLECTION_TABLES)
    )
    totals = detail.selectExpr("count(*) AS listings"), search.selectExpr(
        "count(*) AS search_listings"
    )
    return report_job_result("tables exported", detail, *totals)


def clean_listings(
    spark: SparkSession, store_dir: str, start_from: str | None = None
) -> JobResult:
    """Write ``clean_listings`` and count the validation failures per column."""
    store = Store(spark, store_dir, start_from)
    failures = Observation()
    cleaned = store.replace(
        CLEAN_LISTINGS,
        cleaning.clean_and_count_failures(spread(store.read(LISTINGS)), failures),
    )
    return report_job_result("values that failed their rule", cleaned, **failures.get)


def clean_search_listings(
    spark: SparkSession, store_dir: str, start_from: str | None = None
) -> JobResult:
    """Write ``clean_search_listings``, the typed form of the search table."""
    store = Store(spark, store_dir, start_from)
    cleaned = store.replace(
        CLEAN_SEARCH_LISTINGS,
        cleaning.clean_search_listings(spread(store.read(SEARCH_LISTINGS))),
    )
    return report_job_result(
        "search listings cleaned", cleaned, listings=cleaned.count()
    )


def unify_listings(
    spark: SparkSession, store_dir: str, start_from: str | None = None
) -> JobResult:
    """Write ``unified_listings``: one row per listing with the latest values from both listing tables."""
    store = Store(spark, store_dir, start_from)
    combined = cleaning.unify_listings(
        store.read(LISTINGS), store.read(SEARCH_LISTINGS)
    )
    unified = store.replace(UNIFIED_LISTINGS, combined)
    return report_job_result("listings unified", unified, listings=unified.count())
