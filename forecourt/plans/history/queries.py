"""Price history, lifetimes, churn and reposts across all observations. Visits logged more than once are deduplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forecourt.jobs.summaries import update_coverage
from forecourt.operators import ads, cards, history, links
from forecourt.operators.crawl import explode_listing_ids
from forecourt.plans.trial import create_temp_store
from forecourt.sources.schemas import DETAIL_PAGES, SEARCH_VISITS
from forecourt.sources.scratch import materialize
from forecourt.sources.tables import read_repartitioned

_VISIT_COLUMNS = ["visit_seq", "fetched_at"]


def listing_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's price history as intervals of constant price."""
    return history.build_price_history(
        cards.extract_card_prices(
            read_repartitioned(spark, data_dir, SEARCH_VISITS), _VISIT_COLUMNS
        )
    )


def listing_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each listing's observed time on the market from search and ad pages."""
    visits = cards.extract_page_listing_ids(
        read_repartitioned(spark, data_dir, SEARCH_VISITS), _VISIT_COLUMNS
    ).distinct()
    pages = ads.published_ads(
        read_repartitioned(spark, data_dir, DETAIL_PAGES), ["fetched_at"]
    )
    return history.listing_lifetimes(
        explode_listing_ids(visits, "fetched_at"), pages.filter("listing_id <> ''")
    )


def run_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report new, retained and removed listings per run, relative to the same search's previous run."""
    visits = cards.extract_page_listing_ids(
        read_repartitioned(spark, data_dir, SEARCH_VISITS),
        ["search_id", "run_id", *_VISIT_COLUMNS],
    )
    return history.run_churn(materialize(visits.distinct()))


def detail_price_asof_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each ad page's price to the listing's most recent prior card price."""
    pages = ads.identified_listings(read_repartitioned(spark, data_dir, DETAIL_PAGES))
    return history.asof_join_card_prices(
        pages,
        cards.extract_card_prices(
            read_repartitioned(spark, data_dir, SEARCH_VISITS), _VISIT_COLUMNS
        ),
    )


def repost_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group ads that list the same car under different IDs, based on shared photos."""
    return links.find_repost_groups(
        cards.extract_card_photos(read_repartitioned(spark, data_dir, SEARCH_VISITS))
    )


def approx_unique_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of crawled listings per day, per week and overall."""
    return update_coverage(spark, data_dir, create_temp_store(spark)).rows
