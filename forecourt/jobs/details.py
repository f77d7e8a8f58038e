"""Jobs that parse ad pages and upsert them into the ``listings`` table, keeping the last page per listing."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.concurrency import run_in_parallel
from forecourt.jobs.cache import cache_downloads
from forecourt.jobs.outcome import JobResult, open_store, report_job_result
from forecourt.operators.ads import parse_detail_listings
from forecourt.operators.cache import with_cache_key
from forecourt.operators.merge import keep_latest
from forecourt.operators.reports import dataset_stats, parse_yield
from forecourt.sources.files import read_html_pages, read_seed_file
from forecourt.sources.schemas import (
    DETAIL_PAGES,
    LISTINGS,
    PAGE_CACHE,
    RESPONSES,
    SEEN_URLS,
    Table,
)
from forecourt.sources.scratch import materialize
from forecourt.sources.sizes import spread
from forecourt.sources.store import Store
from forecourt.sources.tables import read_repartitioned, read_table

# Pages from the latest run that contained no ad.
REJECTED_PAGES = Table("rejected_pages", ("path",), "path string")


def parse_details(
    spark: SparkSession,
    input_dir: str,
    store_dir: str,
    scraped_at: datetime | None = None,
) -> JobResult:
    """Parse and count saved ad pages and record those with no ad, without updating ``listings``."""
    store = open_store(spark, input_dir, store_dir, DETAIL_PAGES)
    parsed_pages = _parse_detail_pages(
        read_repartitioned(spark, input_dir, DETAIL_PAGES), ["path"], scraped_at
    )
    _write_rejected_pages(store, parsed_pages)
    totals = parsed_pages.selectExpr("count(*) AS pages", "count(listing_id) AS parsed")
    return report_job_result(
        "ad pages parsed", parsed_pages.filter("listing_id IS NOT NULL"), totals
    )


def ingest_details(
    spark: SparkSession,
    input_dir: str,
    store_dir: str,
    scraped_at: datetime | None = None,
) -> JobResult:
    """Upsert saved ad pages, keeping the most recently fetched page for each listing."""
    store = open_store(spark, input_dir, store_dir, DETAIL_PAGES, LISTINGS)
    return _load_detail_pages(
        store,
        read_repartitioned(spark, input_dir, DETAIL_PAGES),
        ["fetched_at", "path"],
        scraped_at,
    )


def ingest_page_folder(
    spark: SparkSession,
    page_dir: str,
    store_dir: str,
    scraped_at: datetime | None = None,
    start_from: str | None = None,
) -> JobResult:
    """Upsert ad pages from a directory of ``.html`` files, keeping the last file by name for each listing.

    The original URLs are not available, so each listing's ``url`` is set to its file name.
    """
    pages = read_html_pages(spark, page_dir).selectExpr(
        "file_name AS path", "file_name AS url", "html"
    )
    return _load_detail_pages(
        Store(spark, store_dir, start_from), pages, ["path"], scraped_at
    )


def crawl_ad_frontier(
    spark: SparkSession,
    seed_file: str,
    discovered: str,
    input_dir: str,
    store_dir: str,
    scraped_at: datetime | None = None,
) -> JobResult:
    """Register seed URLs, then resolve each pending URL's page, upsert its ad and mark the URL as fetched.

    Pages are read from the cache, falling back to the first successful download. If a listing has several
    pages, the one with the greatest cache key is kept. The result contains the outcome of each attempted URL.
    """
    store = open_store(
        spark, input_dir, store_dir, SEEN_URLS, PAGE_CACHE, RESPONSES, LISTINGS
    )
    seeds = store.missing(
        SEEN_URLS, materialize(read_seed_file(spark, seed_file).distinct())
    )
    new_urls = seeds.select(
        "url",
        F.lit(discovered).cast("string").alias("discovered"),
        F.lit(True).alias("is_new"),
    )
    pending_urls = (
        store.read(SEEN_URLS)
        .filter("NOT fetched")
        .selectExpr("url", "discovered", "false AS is_new")
    )
    requests = materialize(with_cache_key(new_urls.union(pending_urls)))

    cached_pages = store.read(PAGE_CACHE, matching=requests.select("cache_key"))
    downloaded_pages = cache_downloads(
        store, read_table(spark, input_dir, RESPONSES), requests
    )
    pages = cached_pages.selectExpr("*", "'cache' AS source").union(
        downloaded_pages.selectExpr("*", "'download'")
    )
    # The cache does not store URLs, so join them back in after parsing.
    pages = spread(pages, "cache_key").selectExpr("*", "'' AS url", "'' AS path")
    parsed_pages = _parse_detail_pages(pages, ["cache_key", "source"], scraped_at).drop(
        "url"
    )
    fetch_results = requests.join(parsed_pages, "cache_key", "left").selectExpr(
        "*", "source IS NOT NULL AS fetched"
    )
    deduped_listings = materialize(
        keep_latest(
            fetch_results.filter("listing_id <> ''"), LISTINGS.key, ["cache_key"]
        )
    )
    existing_listings = store.read(
        LISTINGS, matching=deduped_listings.select("listing_id")
    )

    # Write the frontier last so that a rerun after an interruption retries the same URLs.
    listings = store.merge(LISTINGS, deduped_listings)
    urls = store.merge(
        SEEN_URLS,
        materialize(
            fetch_results.filter("is_new OR fetched").select(SEEN_URLS.columns)
        ),
    )

    merge_actions = deduped_listings.join(
        existing_listings.selectExpr("listing_id", "true AS was_stored"),
        "listing_id",
        "left",
    ).selectExpr("cache_key", "IF(was_stored, 'replaced', 'inserted') AS action")
    result_df = fetch_results.join(merge_actions, "cache_key", "left").selectExpr(
        "url",
        "cache_key",
        "coalesce(source, 'failed') AS source",
        "fetched",
        "listing_id",
        "price_mad",
        "coalesce(action, IF(listing_id <> '', 'superseded', 'skipped')) AS action",
    )
    added_count_df = requests.selectExpr("count_if(is_new) AS urls_added")
    return report_job_result(
        "ad frontier crawled", result_df, added_count_df, dataset_stats(listings, urls)
    )


def _load_detail_pages(
    store: Store, pages: DataFrame, order_by: Sequence[str], scraped_at: datetime | None
) -> JobResult:
    parsed_pages = _parse_detail_pages(pages, order_by, scraped_at)
    run_in_parallel(
        store.spark,
        lambda: store.upsert(
            LISTINGS, parsed_pages.filter("listing_id <> ''"), order_by
        ),
        lambda: _write_rejected_pages(store, parsed_pages),
    )
    listings = store.read(LISTINGS)
    return report_job_result(
        "ad pages loaded",
        listings,
        parse_yield(parsed_pages),
        dataset_stats(listings, store.read(SEEN_URLS)),
    )


def _parse_detail_pages(
    pages: DataFrame, passthrough_cols: Sequence[str], scraped_at: datetime | None
) -> DataFrame:
    return materialize(
        parse_detail_listings(pages, passthrough_cols, scraped_at, with_rejected=True)
    )


def _write_rejected_pages(store: Store, parsed_pages: DataFrame) -> None:
    store.replace(
        REJECTED_PAGES, parsed_pages.filter("listing_id IS NULL").select("path")
    )
