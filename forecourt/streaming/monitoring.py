"""Streaming queries that monitor crawl health and market prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from forecourt.functions.times import utc_hour
from forecourt.operators.ads import identified_listings
from forecourt.operators.cache import IS_SUCCESS
from forecourt.operators.cards import extract_card_prices
from forecourt.operators.cleaning import IS_PLAUSIBLE_PRICE, clean_listings
from forecourt.operators.history import price_drops
from forecourt.operators.merge import keep_latest
from forecourt.operators.reports import hourly_fetch_health
from forecourt.pricing.model import PriceModel, train_on_all, weights_table
from forecourt.pricing.samples import prepare_priced_cars
from forecourt.sources.schemas import (
    DETAIL_PAGES,
    LISTINGS,
    RESPONSES,
    SEARCH_LISTINGS,
    SEARCH_VISITS,
    Table,
)
from forecourt.sources.scratch import materialize
from forecourt.sources.sizes import spread
from forecourt.sources.store import Store
from forecourt.streaming.runner import AVAILABLE_NOW, Pace, read_inbox_stream, start

FETCH_HEALTH = Table(
    "fetch_health",
    key=("hour_start",),
    schema="""hour_start timestamp, n_responses bigint, n_ok bigint, n_blocked bigint, n_server_errors bigint,
        n_transport_errors bigint, n_other bigint, failure_share double""",
)
PRICE_DROPS = Table(
    "price_drops",
    key=("visit_seq", "item_pos"),
    schema="listing_id string, visit_seq bigint, item_pos int, seen_at timestamp, old_price bigint, new_price bigint",
)
# Each listing's latest card with a plausible price.
KNOWN_PRICES = Table(
    "known_prices",
    ("listing_id",),
    "listing_id string, visit_seq bigint, item_pos int, price_mad bigint",
)
PAGE_ESTIMATES = Table(
    "page_estimates",
    ("path",),
    "path string, listing_id string, price_mad bigint, estimate_mad double",
)
STREAM_MODEL = "stream_price_model"


def stream_fetch_health(
    spark: SparkSession, inbox_dir: str, store_dir: str, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Upsert hourly fetch outcome counts into ``fetch_health``, updating past hours when late responses arrive."""
    store = Store(spark, store_dir)
    responses_df = read_inbox_stream(spark, inbox_dir, RESPONSES, pace).selectExpr(
        "response_seq",
        "status",
        f"{utc_hour('fetched_at')} AS hour_start",
        f"{IS_SUCCESS} AS succeeded",
    )
    hourly_df = hourly_fetch_health(responses_df.dropDuplicates(["response_seq"]))
    return start(
        hourly_df,
        lambda updates_df: store.patch(FETCH_HEALTH, updates_df),
        store,
        "fetch_health",
        pace,
    )


def stream_price_drops(
    spark: SparkSession,
    inbox_dir: str,
    store_dir: str,
    start_from: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append search result cards priced below their listing's last known price to ``price_drops``.

    Assumes search pages arrive in visit order. Listings not yet seen by the stream fall back to
    their price in ``search_listings``. Implausible prices are ignored.
    """
    store = Store(spark, store_dir, start_from)

    def write_batch(visits_df: DataFrame) -> None:
        prices_df = extract_card_prices(
            spread(visits_df, "visit_seq"), ["visit_seq", "fetched_at"]
        ).filter(IS_PLAUSIBLE_PRICE)
        cards_df = materialize(prices_df.distinct())
        ids_df = cards_df.select("listing_id").distinct()
        fallback_df = (
            store.read(SEARCH_LISTINGS, matching=ids_df)
            .filter(IS_PLAUSIBLE_PRICE)
            .select("listing_id", "price_mad")
        )
        known_prices_df = materialize(
            store.read(KNOWN_PRICES, matching=ids_df).unionByName(
                fallback_df, allowMissingColumns=True
            )
        )
        # Write alerts first: once the known prices are updated, a replayed batch detects no drops.
        store.append_missing(
            PRICE_DROPS, materialize(price_drops(cards_df, known_prices_df))
        )
        observations_df = known_prices_df.union(
            cards_df.select(known_prices_df.columns)
        )
        store.patch(
            KNOWN_PRICES,
            keep_latest(observations_df, KNOWN_PRICES.key, ["visit_seq", "item_pos"]),
        )

    return start(
        read_inbox_stream(spark, inbox_dir, SEARCH_VISITS, pace),
        write_batch,
        store,
        "price_drops",
        pace,
    )


def stream_price_estimates(
    spark: SparkSession,
    inbox_dir: str,
    store_dir: str,
    start_from: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append a price estimate to ``page_estimates`` for each incoming listing detail page.

    The first run trains and saves a model on the stored listings. Every run loads that saved model.
    """
    store = Store(spark, store_dir, start_from)
    if not store.manifest(weights_table(STREAM_MODEL)).version:
        train_on_all(prepare_priced_cars(store.read(LISTINGS))).save(
            store, STREAM_MODEL
        )
    model = PriceModel.load(store, STREAM_MODEL)

    def write_batch(pages_df: DataFrame) -> None:
        listings_df = clean_listings(
            identified_listings(spread(pages_df, "path")), keep=["path"]
        )
        new_listings_df = store.missing(
            PAGE_ESTIMATES, materialize(listings_df.dropDuplicates(["path"]))
        )
        store.append(
            PAGE_ESTIMATES,
            model.estimate(new_listings_df, ["path", "listing_id", "price_mad"]),
        )

    return start(
        read_inbox_stream(spark, inbox_dir, DETAIL_PAGES, pace),
        write_batch,
        store,
        "price_estimates",
        pace,
    )
