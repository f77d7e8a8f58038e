"""Jobs that parse search pages into ``search_listings``, keeping the first occurrence of each listing."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.concurrency import run_in_parallel
from forecourt.jobs.cache import cache_downloads, compact_page_folder
from forecourt.jobs.outcome import JobResult, open_store, report_job_result
from forecourt.operators import crawl
from forecourt.operators.bloom import bloom_semi_join, bloom_prefilter
from forecourt.operators.cache import new_cache_entries
from forecourt.operators.cards import extract_page_listing_ids, search_listings
from forecourt.operators.reports import search_summary
from forecourt.operators.skew import salted_join
from forecourt.sources.schemas import (
    PAGE_CACHE,
    RESPONSES,
    SEARCH_LISTINGS,
    SEARCH_VISITS,
    SEARCHES,
    Table,
)
from forecourt.sources.scratch import materialize
from forecourt.sources.sizes import spread
from forecourt.sources.tables import read_repartitioned, read_table

_VISIT_ORDER = ["search_id", "visit_no"]
_CARD_ORDER = [*_VISIT_ORDER, "item_pos"]
_VISIT_SCHEMA = "search_id bigint, visit_no bigint, search_page bigint, n_listings bigint, status string"

# Per-page status of the latest crawl. In a range crawl, the only empty page marks where it stopped.
RANGE_VISITS = Table("range_visits", ("search_id", "visit_no"), _VISIT_SCHEMA)
SAMPLE_VISITS = Table(
    "sample_visits",
    ("search_id", "visit_no"),
    f"{_VISIT_SCHEMA}, seen bigint, unique_listings bigint",
)
RANGE_LISTINGS = Table(
    "range_listings",
    key=("search_id", "search_page", "item_pos"),
    schema=f"search_id bigint, item_pos int, {SEARCH_LISTINGS.schema}",
)


def ingest_search_visits(
    spark: SparkSession,
    input_dir: str,
    store_dir: str,
    scraped_at: datetime | None = None,
) -> JobResult:
    """Load the log of visited search pages, keeping the first occurrence of each listing."""
    store = open_store(spark, input_dir, store_dir, SEARCH_VISITS, SEARCH_LISTINGS)
    cards = search_listings(
        read_repartitioned(spark, input_dir, SEARCH_VISITS), ["visit_seq"], scraped_at
    )
    store.insert_new(SEARCH_LISTINGS, cards, order_by=["visit_seq", "item_pos"])
    listings = store.read(SEARCH_LISTINGS)
    return report_job_result("search visits loaded", listings, search_summary(listings))


def ingest_search_sample(
    spark: SparkSession,
    input_dir: str,
    store_dir: str,
    draw: int = crawl.SAMPLE_SEED,
    scraped_at: datetime | None = None,
) -> JobResult:
    """Crawl a reproducible sample of each search's pages and insert the new listings.

    Failed and empty pages do not stop the crawl. Each visit is recorded in ``sample_visits``.
    """
    store = open_store(
        spark, input_dir, store_dir, SEARCHES, RESPONSES, PAGE_CACHE, SEARCH_LISTINGS
    )
    plan = materialize(
        crawl.sample_pages(read_table(spark, input_dir, SEARCHES), draw).drop("url")
    )
    cache_downloads(store, read_table(spark, input_dir, RESPONSES), plan)
    pages = store.read(PAGE_CACHE, matching=plan.select("cache_key"))
    existing_listings = store.read(SEARCH_LISTINGS)
    parsed_cards = _parse_search_pages(pages, scraped_at)
    cards = _join_visits_to_pages(plan, parsed_cards, "inner")

    def write_visits() -> DataFrame:
        card_counts = pages.selectExpr("cache_key", "0 AS n").union(
            parsed_cards.selectExpr("cache_key", "1")
        )
        visits = _join_visits_to_pages(
            plan, card_counts.groupBy("cache_key").agg(F.expr("sum(n) AS n_listings"))
        )
        progress = crawl.with_crawl_progress(
            visits, cards, existing_listings, "search_id", _VISIT_ORDER
        )
        return store.replace(
            SAMPLE_VISITS, crawl.page_yield(progress).selectExpr(*SAMPLE_VISITS.columns)
        )

    visits, _ = run_in_parallel(
        spark,
        write_visits,
        lambda: store.insert_new(SEARCH_LISTINGS, cards, _CARD_ORDER),
    )
    listings = store.read(SEARCH_LISTINGS)
    return report_job_result(
        "search sample loaded",
        listings,
        _aggregate_visit_totals(visits),
        search_summary(listings),
    )


def ingest_search_range(
    spark: SparkSession,
    input_dir: str,
    store_dir: str,
    first_page: int = crawl.FIRST_PAGE,
    last_page: int = crawl.LAST_PAGE,
    scraped_at: datetime | None = None,
) -> JobResult:
    """Crawl each search's pages in order up to its first empty page, without deduplicating.

    The page range is the default for searches that do not specify one. Listings are written to
    ``range_listings``, and each visit is recorded in ``range_visits``.
    """
    store = open_store(spark, input_dir, store_dir, SEARCHES, RESPONSES, PAGE_CACHE)
    plan = materialize(
        crawl.plan_page_visits(
            read_table(spark, input_dir, SEARCHES), first_page, last_page
        ).drop("url")
    )
    planned_keys = plan.select("cache_key")
    cache = store.read(PAGE_CACHE, matching=planned_keys)
    downloaded = materialize(
        new_cache_entries(
            lambda _: cache, read_table(spark, input_dir, RESPONSES), planned_keys
        )
    )

    # Listing ids are enough to find where each search stops, so only the pages before that are fully parsed.
    counts = extract_page_listing_ids(
        spread(cache.union(downloaded), "cache_key"), ["cache_key"]
    )
    truncated_plan = crawl.truncate_at_first_empty_page(
        _join_visits_to_pages(plan, materialize(counts.drop("listing_ids"))),
        *_VISIT_ORDER,
    )
    visits = materialize(crawl.page_yield(truncated_plan))

    def write_listings() -> DataFrame:
        pages = bloom_prefilter(
            cache.union(downloaded), visits.filter("status = 'ok'").select("cache_key")
        )
        cards = _join_visits_to_pages(
            visits, _parse_search_pages(pages, scraped_at), "inner"
        )
        return store.replace(RANGE_LISTINGS, cards.selectExpr(*RANGE_LISTINGS.columns))

    listings, *_ = run_in_parallel(
        spark,
        write_listings,
        lambda: store.replace(RANGE_VISITS, visits.drop("cache_key")),
        lambda: store.append(
            PAGE_CACHE, bloom_semi_join(downloaded, visits.select("cache_key"))
        ),
    )
    return report_job_result(
        "search range crawled", listings, _aggregate_visit_totals(visits)
    )


def crawl_page_folder(
    spark: SparkSession,
    page_dir: str,
    input_dir: str,
    store_dir: str,
    scraped_at: datetime | None = None,
) -> JobResult:
    """Import a folder of saved pages into the cache, and insert the new listings from all planned search pages.

    Nothing is downloaded: cache misses are skipped, and empty pages do not stop a search.
    """
    store = open_store(spark, input_dir, store_dir, SEARCHES, SEARCH_LISTINGS)
    n_imported = compact_page_folder(spark, page_dir, store_dir).figures["added"]
    plan = materialize(
        crawl.plan_page_visits(read_table(spark, input_dir, SEARCHES)).drop("url")
    )
    pages = store.read(PAGE_CACHE, matching=plan.select("cache_key"))
    store.insert_new(
        SEARCH_LISTINGS,
        _join_visits_to_pages(plan, _parse_search_pages(pages, scraped_at), "inner"),
        _CARD_ORDER,
    )

    visits = _join_visits_to_pages(plan, pages.select("cache_key", "saved_at"))
    totals = visits.selectExpr(
        "count(saved_at) AS pages_served", "count_if(saved_at IS NULL) AS pages_missing"
    )
    listings = store.read(SEARCH_LISTINGS)
    return report_job_result(
        "page folder crawled",
        listings,
        totals,
        search_summary(listings),
        files_adopted=n_imported,
    )


def _parse_search_pages(pages: DataFrame, scraped_at: datetime | None) -> DataFrame:
    """Parse cached pages into cards before joining to visits, so a page shared by several searches is parsed once."""
    # The page number belongs to the visit, not to the page.
    pages = spread(pages, "cache_key").selectExpr("*", "NULL AS search_page")
    return materialize(
        search_listings(pages, ["cache_key"], scraped_at).drop("search_page")
    )


def _join_visits_to_pages(
    plan: DataFrame, page_data: DataFrame, how: str = "left"
) -> DataFrame:
    return salted_join(plan, page_data, ["cache_key"], _VISIT_ORDER, how)


def _aggregate_visit_totals(visits: DataFrame) -> DataFrame:
    return visits.selectExpr(
        "count(*) AS visits",
        "count_if(status = 'failed') AS failed",
        "coalesce(sum(n_listings), 0) AS seen",
    )
