"""Jobs that migrate the flat tables and page files of a dataset collected without this library."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from forecourt.concurrency import run_in_parallel
from forecourt.jobs.outcome import JobResult, report_job_result
from forecourt.operators.addresses import resolve_listing_urls, with_file_cache_key
from forecourt.operators.reports import dataset_stats
from forecourt.session import prepare_session
from forecourt.sources.export import with_flat_schema, restore_from_flat
from forecourt.sources.files import read_seed_urls
from forecourt.sources.filesystem import Location
from forecourt.sources.parquet import find_table, read_parquet
from forecourt.sources.schemas import (
    COLLECTION_TABLES,
    FOUND_URLS,
    LISTINGS,
    RESPONSES,
    SEARCH_LISTINGS,
    SEEN_URLS,
    Table,
)
from forecourt.sources.scratch import materialize
from forecourt.sources.store import Store
from forecourt.sources.tables import (
    validate_parquet_schema,
    validate_input_schemas,
    read_table,
)

# Rows rejected by the latest flat import, as JSON, with their occurrence counts in the dump.
REJECTED_ROWS = Table(
    "rejected_rows",
    ("flat_row", "table_name"),
    "flat_row string, table_name string, reason string, copies bigint",
)


def import_flat_tables(spark: SparkSession, dump_dir: str, store_dir: str) -> JobResult:
    """Load a flat dump of both listing tables and the frontier into a store, preserving parse times and flags.

    Each table is read from Parquet at ``<table>`` or ``<table>.parquet``, as written by ``export-flat-tables``.
    Missing tables are treated as empty. Rows with a missing key or a malformed timestamp, flag or list are
    written to ``rejected_rows`` with the reason, and a table with duplicate keys is rejected. Existing rows
    are left unchanged. The result is the union of all three tables, read back from the store and keyed by
    ``table_name`` and ``row_key``.
    """
    store = Store(prepare_session(spark), store_dir)
    flat_dfs = run_in_parallel(
        spark,
        *(partial(_read_dump, spark, dump_dir, table) for table in COLLECTION_TABLES),
    )

    def import_table(table: Table, flat_df: DataFrame) -> DataFrame:
        parsed_rows = materialize(restore_from_flat(flat_df, table))
        new_rows = store.missing(table, parsed_rows.filter("flat_row IS NULL")).select(
            table.columns
        )
        if not store.manifest(table).version or not new_rows.isEmpty():
            store.write(table, store.read(table).union(new_rows))
        rejected_rows = parsed_rows.filter("flat_row IS NOT NULL")
        return rejected_rows.selectExpr(
            "flat_row",
            f"'{table.name}' AS table_name",
            "array_join(problems, ', ') AS reason",
        )

    rejected_rows = _union_by_name(
        run_in_parallel(
            spark,
            *(
                partial(import_table, *args)
                for args in zip(COLLECTION_TABLES, flat_dfs)
            ),
        )
    )
    rejected_rows = store.replace(
        REJECTED_ROWS,
        rejected_rows.groupBy(rejected_rows.columns)
        .count()
        .toDF(*REJECTED_ROWS.columns),
    )
    result_df = _union_by_name(
        store.read(table).selectExpr(
            f"'{table.name}' AS table_name", f"{table.key[0]} AS row_key", "*"
        )
        for table in COLLECTION_TABLES
    )
    rejected_count_df = rejected_rows.selectExpr("coalesce(sum(copies), 0) AS rejected")
    return report_job_result(
        "flat tables imported",
        result_df,
        dataset_stats(store.read(LISTINGS), store.read(SEEN_URLS)),
        rejected_count_df,
    )


def restore_listing_urls(
    spark: SparkSession,
    store_dir: str,
    input_dir: str | None = None,
    list_dir: str | None = None,
) -> JobResult:
    """Replace file paths with the original URLs for listings that were loaded from page files.

    File names are URL hashes, so they are matched against the hashes of all known URLs: those in the frontier
    and the search table, the found URLs and responses in ``input_dir``, and the seed lists in ``list_dir``.
    Unmatched listings fall back to their search card's URL. Only ``url`` is updated. The result contains each
    listing's ``url``, its file's ``cache_key`` and the ``source`` of the URL: kept, key, card or unknown.
    """
    store = Store(prepare_session(spark), store_dir, start_from=input_dir)
    url_sources = [store.read(SEEN_URLS), store.read(SEARCH_LISTINGS)]
    if input_dir:
        validate_input_schemas(
            spark, input_dir, FOUND_URLS, RESPONSES, *COLLECTION_TABLES
        )
        url_sources += (
            read_table(spark, input_dir, table) for table in (FOUND_URLS, RESPONSES)
        )
    if list_dir:
        url_sources.append(read_seed_urls(spark, list_dir))

    listings = with_file_cache_key(store.read(LISTINGS).select("listing_id", "url"))
    listings_from_files = materialize(listings.filter("cache_key IS NOT NULL"))
    cards = store.read(
        SEARCH_LISTINGS, matching=listings_from_files.select("listing_id")
    )
    url_lookup = materialize(
        resolve_listing_urls(
            listings_from_files,
            _union_by_name(df.select("url") for df in url_sources),
            cards,
        )
    )
    resolved_urls = url_lookup.filter("source <> 'unknown'").select("listing_id", "url")
    updated_listings = (
        store.read(LISTINGS, matching=resolved_urls.select("listing_id"))
        .drop("url")
        .join(resolved_urls, "listing_id")
    )
    store.merge(LISTINGS, materialize(updated_listings))

    count_exprs = (
        f"count_if(source = '{source}') AS urls_{source}"
        for source in ("key", "card", "unknown")
    )
    result_df = url_lookup.union(
        listings.filter("cache_key IS NULL").selectExpr("*", "'kept'")
    )
    return report_job_result(
        "listing URLs restored", result_df, url_lookup.selectExpr(*count_exprs)
    )


def _read_dump(spark: SparkSession, dump_dir: str, table: Table) -> DataFrame:
    flat_table = with_flat_schema(table)
    export_location = Location(spark, f"{dump_dir}/{table.name}")
    if not (
        path := (
            export_location.uri
            if export_location.exists()
            else find_table(spark, dump_dir, table)
        )
    ):
        return read_parquet(spark, flat_table)
    validate_parquet_schema(spark, path, flat_table)
    return read_parquet(spark, flat_table, path)


def _union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
