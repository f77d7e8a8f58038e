"""Queries that preview the stored tables after each load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forecourt.jobs import details, refresh, search, tables
from forecourt.operators import reports
from forecourt.operators.cards import extract_card_prices
from forecourt.operators.merge import insert_new
from forecourt.plans.trial import PARSE_TIME, create_temp_store
from forecourt.sources.export import flatten_for_export
from forecourt.sources.schemas import (
    LISTINGS,
    SEARCH_LISTINGS,
    SEARCH_VISITS,
    SEEN_URLS,
)
from forecourt.sources.scratch import scratch_path
from forecourt.sources.store import Store
from forecourt.sources.tables import read_repartitioned, read_table


def ingest_search_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the search table after ingesting the page visit log."""
    return search.ingest_search_visits(
        spark, data_dir, create_temp_store(spark), PARSE_TIME
    ).rows


def ingest_search_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the search table after a sampled crawl of each saved search."""
    return search.ingest_search_sample(
        spark, data_dir, create_temp_store(spark), scraped_at=PARSE_TIME
    ).rows


def ingest_search_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listings from each search's consecutive pages, up to the first empty page."""
    return search.ingest_search_range(
        spark, data_dir, create_temp_store(spark), scraped_at=PARSE_TIME
    ).rows


def search_sample_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each visit's outcome in the sampled crawl, with running totals of seen and unique listings."""
    store = Store(spark, create_temp_store(spark))
    search.ingest_search_sample(spark, data_dir, store.root)
    return store.read(search.SAMPLE_VISITS)


def search_range_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each visit's outcome in the range crawl: a failure, a listing count or the terminating empty page."""
    store = Store(spark, create_temp_store(spark))
    search.ingest_search_range(spark, data_dir, store.root)
    return store.read(search.RANGE_VISITS)


def ingest_detail_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listings table after upserting the saved ad pages."""
    return details.ingest_details(
        spark, data_dir, create_temp_store(spark), PARSE_TIME
    ).rows


def refresh_all_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sizes of the four stored tables after a full collection cycle."""
    return refresh.refresh_all_tables(
        spark, data_dir, create_temp_store(spark), PARSE_TIME
    ).rows


def store_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shapes of the three keyed tables after a round trip through a new store."""
    return tables.import_tables(spark, data_dir, create_temp_store(spark)).rows


def export_flat_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the flattened listings and read them back."""
    return tables.export_flat_tables(
        spark, create_temp_store(spark), scratch_path(spark, "export"), data_dir
    ).rows


def export_flat_search_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the search listings flattened for export."""
    return flatten_for_export(read_table(spark, data_dir, SEARCH_LISTINGS))


def dataset_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored listings, priced listings, known URLs and pending URLs."""
    return reports.dataset_stats(
        read_table(spark, data_dir, LISTINGS), read_table(spark, data_dir, SEEN_URLS)
    )


def search_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unique listings and priced listings in the search table after ingesting the visits."""
    stored_listings = read_table(spark, data_dir, SEARCH_LISTINGS).select(
        "listing_id", "price_mad"
    )
    cards = extract_card_prices(
        read_repartitioned(spark, data_dir, SEARCH_VISITS), ["visit_seq"]
    )
    return reports.search_summary(
        insert_new(stored_listings, cards, ["listing_id"], ["visit_seq", "item_pos"])
    )
