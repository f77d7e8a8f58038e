"""Queries for crawl planning, cache and frontier state, and crawl run metrics."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from forecourt.jobs import cache as cache_jobs
from forecourt.jobs import frontier as frontier_jobs
from forecourt.jobs.summaries import publish_url_filter
from forecourt.operators import cache, crawl, frontier, sketches
from forecourt.operators.cards import extract_page_listing_ids
from forecourt.operators.links import compute_link_depths
from forecourt.plans.trial import create_temp_store
from forecourt.sources.files import split_url_lists
from forecourt.sources.schemas import (
    DETAIL_PAGES,
    FOUND_URLS,
    LISTINGS,
    PAGE_CACHE,
    RESPONSES,
    SEARCH_LISTINGS,
    SEARCH_VISITS,
    SEARCHES,
    SEEN_URLS,
    URL_LISTS,
)
from forecourt.sources.scratch import materialize
from forecourt.sources.tables import read_repartitioned, read_table


def plan_page_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page URLs of each saved search in order, with their cache keys."""
    return crawl.plan_page_visits(read_table(spark, data_dir, SEARCHES))


def sample_search_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible sample of each search's pages, in shuffled visit order."""
    return crawl.sample_pages(read_table(spark, data_dir, SEARCHES)).drop("cache_key")


def lookup_cached_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each batch's discovered URLs in the page cache and flag cache misses."""
    requests = (
        read_table(spark, data_dir, FOUND_URLS).select("batch_seq", "url").distinct()
    )
    return cache.lookup_cached_pages(
        requests, partial(read_table, spark, data_dir, PAGE_CACHE)
    )


def update_page_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page cache after adding successful downloads."""
    return cache_jobs.update_page_cache(spark, data_dir, create_temp_store(spark)).rows


def retry_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return uncached URLs whose downloads have all failed, with their failure history."""
    return cache.retry_queue(
        read_table(spark, data_dir, RESPONSES), read_table(spark, data_dir, PAGE_CACHE)
    )


def register_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new URLs that each discovered batch adds to the frontier."""
    return frontier_jobs.register_urls(spark, data_dir, create_temp_store(spark)).rows


def mark_urls_fetched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frontier after marking downloaded URLs as fetched."""
    return frontier_jobs.mark_urls_fetched(
        spark, data_dir, create_temp_store(spark)
    ).rows


def pending_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next batch of URLs to fetch."""
    return frontier.pending_urls(read_table(spark, data_dir, SEEN_URLS))


def frontier_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frontier after one cycle, with new URLs and the next batch flagged."""
    return frontier_jobs.frontier_cycle(spark, data_dir, create_temp_store(spark)).rows


def discover_detail_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ad URLs added to the frontier from visited search pages."""
    return frontier_jobs.discover_detail_urls(
        spark, data_dir, create_temp_store(spark)
    ).rows


def frontier_cache_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mismatches between the frontier and the page cache."""
    return frontier.reconcile_with_cache(
        *(read_table(spark, data_dir, table) for table in (SEEN_URLS, PAGE_CACHE))
    )


def detail_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return search-only listings with the reason each has no detail row."""
    tables = (SEARCH_LISTINGS, LISTINGS, SEEN_URLS, PAGE_CACHE)
    return frontier.detail_backlog(
        *(read_table(spark, data_dir, table) for table in tables)
    )


def frequent_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters among discovered URLs, such as promoted ads and menu links."""
    return sketches.find_frequent_urls(read_table(spark, data_dir, FOUND_URLS))


def seen_url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check discovered URLs against a compact membership filter built from the frontier."""
    return publish_url_filter(spark, data_dir, create_temp_store(spark)).rows


def link_crawl_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the crawl depth of each URL reachable from the seed URLs through links in saved pages."""
    seed_urls = split_url_lists(read_table(spark, data_dir, URL_LISTS))
    return compute_link_depths(
        seed_urls, read_repartitioned(spark, data_dir, DETAIL_PAGES)
    )


def page_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings per visited search page and flag failed or empty pages."""
    return crawl.page_yield(
        _read_visits(spark, data_dir).drop("listing_ids").distinct()
    )


def until_first_empty_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cards collected in each logged run before its first empty page."""
    visits = crawl.truncate_at_first_empty_page(
        materialize(_read_visits(spark, data_dir).distinct()), "run_id", "visit_seq"
    )
    return crawl.explode_listing_ids(visits, "run_id", "visit_seq", "search_page")


def crawl_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the run's cumulative listing count and the search table size after each page visit."""
    visits = materialize(_read_visits(spark, data_dir).distinct())
    cards = crawl.explode_listing_ids(visits, "visit_seq")
    stored_listings = read_table(spark, data_dir, SEARCH_LISTINGS)
    progress = crawl.with_crawl_progress(
        visits.drop("listing_ids"), cards, stored_listings, "run_id", ["visit_seq"]
    )
    return progress.selectExpr(
        "visit_seq",
        "run_id",
        "run_visits AS visit_no",
        "search_page",
        "n_listings",
        "seen",
        "unique_listings",
    )


def _read_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_page_listing_ids(
        read_repartitioned(spark, data_dir, SEARCH_VISITS),
        ["visit_seq", "run_id", "search_page"],
    )
