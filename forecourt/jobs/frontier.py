"""Jobs that maintain the ``seen_urls`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forecourt.jobs.outcome import JobResult, open_store, report_job_result
from forecourt.operators import frontier
from forecourt.operators.cache import IS_SUCCESS
from forecourt.operators.cards import extract_card_links
from forecourt.operators.reports import frontier_stats
from forecourt.sources.schemas import (
    FOUND_URLS,
    PAGE_CACHE,
    RESPONSES,
    SEARCH_VISITS,
    SEEN_URLS,
    Table,
)
from forecourt.sources.scratch import materialize
from forecourt.sources.store import Store
from forecourt.sources.tables import read_repartitioned, read_table

# The URLs that the downloader should fetch next.
NEXT_BATCH = Table(
    "next_batch", ("url",), "url string, discovered string, position int"
)


def register_urls(spark: SparkSession, input_dir: str, store_dir: str) -> JobResult:
    """Add newly discovered URLs to the frontier and report the number added per batch."""
    store = open_store(spark, input_dir, store_dir, FOUND_URLS, SEEN_URLS)
    found_urls = read_table(spark, input_dir, FOUND_URLS)
    known_urls = store.read(SEEN_URLS)
    new_urls = materialize(
        frontier.find_new_urls(
            store.read(SEEN_URLS, matching=found_urls.select("url")), found_urls
        )
    )
    store.append(SEEN_URLS, new_urls.drop("batch_seq"))
    n_known = known_urls.count()
    n_added = new_urls.count()
    batch_report = frontier.registration_report(found_urls, new_urls, n_known)
    return report_job_result(
        "URLs registered",
        batch_report,
        urls_added=n_added,
        urls_known=n_known + n_added,
    )


def mark_urls_fetched(spark: SparkSession, input_dir: str, store_dir: str) -> JobResult:
    """Mark the known URLs that were downloaded successfully as fetched."""
    store = open_store(spark, input_dir, store_dir, RESPONSES, SEEN_URLS)
    downloaded_urls = materialize(_read_downloaded_urls(spark, input_dir).distinct())
    fetched_urls = materialize(
        frontier.find_newly_fetched(
            store.read(SEEN_URLS, matching=downloaded_urls), downloaded_urls
        )
    )
    return report_job_result(
        "URLs marked",
        store.merge(SEEN_URLS, fetched_urls),
        urls_marked=fetched_urls.count(),
    )


def discover_detail_urls(
    spark: SparkSession, input_dir: str, store_dir: str
) -> JobResult:
    """Extract ad URLs from the cards on visited search pages and add new ones to the frontier."""
    store = open_store(spark, input_dir, store_dir, SEARCH_VISITS, SEEN_URLS)
    visits = read_repartitioned(spark, input_dir, SEARCH_VISITS).withColumnRenamed(
        "url", "page_url"
    )
    cards = materialize(extract_card_links(visits, ["visit_seq", "page_url"]))
    new_urls = materialize(
        frontier.discover_detail_urls(
            store.read(SEEN_URLS, matching=cards.select("url")), cards
        )
    )
    store.append(SEEN_URLS, new_urls.select(SEEN_URLS.columns))
    return report_job_result(
        "ad URLs discovered", new_urls, urls_added=new_urls.count()
    )


def frontier_cycle(
    spark: SparkSession,
    input_dir: str,
    store_dir: str,
    batch_size: int = frontier.BATCH_SIZE,
) -> JobResult:
    """Register discovered URLs, mark cached or downloaded URLs as fetched and write the ``next_batch`` to fetch."""
    store = open_store(
        spark, input_dir, store_dir, FOUND_URLS, RESPONSES, SEEN_URLS, PAGE_CACHE
    )
    new_urls = frontier.find_new_urls(
        store.read(SEEN_URLS), read_table(spark, input_dir, FOUND_URLS)
    )
    changes = update_frontier(store, new_urls, _read_downloaded_urls(spark, input_dir))
    urls = store.read(SEEN_URLS)
    next_batch = store.replace(NEXT_BATCH, frontier.pending_urls(urls, batch_size))
    result_df = (
        urls.join(changes.select("url", "is_new"), "url", "left")
        .join(next_batch.selectExpr("url", "true AS in_next_batch"), "url", "left")
        .fillna({"is_new": False, "in_next_batch": False})
    )
    return report_job_result(
        "frontier cycled",
        result_df,
        changes.selectExpr("count_if(is_new) AS urls_added"),
        frontier_stats(urls),
    )


def update_frontier(
    store: Store, new_urls: DataFrame, downloaded_urls: DataFrame | None = None
) -> DataFrame:
    """Insert new URLs and mark cached or downloaded URLs as fetched in a single write. Returns the changed rows."""
    pending_urls = (
        store.read(SEEN_URLS).filter("NOT fetched").selectExpr("*", "false AS is_new")
    )
    pending_urls = pending_urls.union(new_urls.selectExpr(*SEEN_URLS.columns, "true"))
    updated_urls = frontier.mark_fetched(
        pending_urls, store.read(PAGE_CACHE).select("cache_key")
    )
    if downloaded_urls is not None:
        updated_urls = frontier.mark_fetched(updated_urls, downloaded_urls)
    changes = materialize(updated_urls.filter("is_new OR fetched"))
    store.merge(SEEN_URLS, changes)
    return changes


def _read_downloaded_urls(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_table(spark, input_dir, RESPONSES).filter(IS_SUCCESS).select("url")
