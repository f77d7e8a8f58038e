"""Job that runs the full ingestion pipeline."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from forecourt.concurrency import run_in_parallel
from forecourt.jobs.cache import cache_downloads
from forecourt.jobs.frontier import update_frontier
from forecourt.jobs.outcome import JobResult, open_store, report_job_result
from forecourt.operators.ads import identified_listings
from forecourt.operators.cards import search_listings
from forecourt.operators.frontier import discover_detail_urls, find_new_urls
from forecourt.operators.reports import (
    dataset_stats,
    search_summary,
    combine_aggregates,
)
from forecourt.sources.schemas import (
    DETAIL_PAGES,
    FOUND_URLS,
    LISTINGS,
    PAGE_CACHE,
    RESPONSES,
    SEARCH_LISTINGS,
    SEARCH_VISITS,
    SEEN_URLS,
)
from forecourt.sources.scratch import materialize
from forecourt.sources.tables import read_repartitioned, read_table

_INPUT_TABLES = (RESPONSES, DETAIL_PAGES, SEARCH_VISITS, FOUND_URLS)
_STORED_TABLES = (PAGE_CACHE, LISTINGS, SEARCH_LISTINGS, SEEN_URLS)


def refresh_all_tables(
    spark: SparkSession,
    input_dir: str,
    store_dir: str,
    scraped_at: datetime | None = None,
    run_name: str | None = None,
) -> JobResult:
    """Refresh the page cache, both listing tables and the frontier, and report their row counts.

    The job is safe to rerun. Pass the ``run_name`` of an interrupted run to resume it and skip
    the tables it already completed.
    """
    store = open_store(
        spark, input_dir, store_dir, *_INPUT_TABLES, *_STORED_TABLES, run_name=run_name
    )
    pending_tables = {
        table
        for table in _STORED_TABLES
        if run_name is None or store.manifest(table).run_name != run_name
    }

    def load_cache() -> None:
        if PAGE_CACHE in pending_tables:
            cache_downloads(store, read_table(spark, input_dir, RESPONSES))

    def load_detail_listings() -> None:
        if LISTINGS in pending_tables:
            listings = identified_listings(
                read_repartitioned(spark, input_dir, DETAIL_PAGES), scraped_at
            )
            store.upsert(LISTINGS, listings, order_by=["fetched_at", "path"])

    def load_search_listings() -> DataFrame:
        visits = read_repartitioned(spark, input_dir, SEARCH_VISITS).withColumnRenamed(
            "url", "page_url"
        )
        cards = search_listings(visits, ["visit_seq", "page_url"], scraped_at)
        if SEARCH_LISTINGS in pending_tables:
            cards = materialize(cards)
            store.insert_new(SEARCH_LISTINGS, cards, order_by=["visit_seq", "item_pos"])
        return cards

    cards, *_ = run_in_parallel(
        spark, load_search_listings, load_detail_listings, load_cache
    )
    # Update the frontier last: it takes URLs from the search cards and flags from the updated cache.
    if SEEN_URLS in pending_tables:
        seen_urls = store.read(SEEN_URLS)
        new_urls = find_new_urls(
            seen_urls, read_table(spark, input_dir, FOUND_URLS)
        ).select(SEEN_URLS.columns)
        detail_urls = discover_detail_urls(seen_urls.union(new_urls), cards).select(
            SEEN_URLS.columns
        )
        update_frontier(store, new_urls.union(detail_urls))

    counts = materialize(
        combine_aggregates(
            store.read(PAGE_CACHE).selectExpr("count(*) AS cached_pages"),
            search_summary(store.read(SEARCH_LISTINGS)).toDF(
                "search_listings", "search_with_price"
            ),
            dataset_stats(store.read(LISTINGS), store.read(SEEN_URLS)),
        )
    )
    return report_job_result("all tables refreshed", counts, counts)
