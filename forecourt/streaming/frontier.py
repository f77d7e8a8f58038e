"""Streams that track URLs from discovery to download. Both inputs may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from forecourt.functions.times import seconds_between
from forecourt.operators.cache import IS_SUCCESS
from forecourt.operators.skew import salted_join
from forecourt.sources.schemas import FOUND_URLS, RESPONSES, SEEN_URLS, Table
from forecourt.sources.scratch import materialize
from forecourt.sources.sizes import estimate_parquet_bytes, will_be_broadcast
from forecourt.sources.store import Store
from forecourt.streaming.runner import AVAILABLE_NOW, Pace, read_inbox_stream, start

# URLs that this stream inserted into the frontier. Only their ``discovered`` labels may still be corrected.
STREAMED_URLS = Table("streamed_urls", ("url",), "url string")

DOWNLOAD_TIMES = Table(
    "download_times", ("url", "fetched_at"), "url string, fetched_at timestamp"
)
DISCOVERY_LATENCY = Table(
    "discovery_latency",
    ("url",),
    "url string, first_found_at timestamp, fetched_at timestamp, wait_seconds bigint",
)

# Looking up URLs that cannot be broadcast shuffles about this many times their size: the Bloom filter
# is built twice, and the join that identifies its false positives shuffles both sides.
LOOKUP_COST = 4


def stream_frontier(
    spark: SparkSession,
    inbox_dir: str,
    store_dir: str,
    start_from: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain ``seen_urls`` from discovered URLs and download responses.

    The streaming state holds each URL's earliest discovery and whether it was downloaded, so a download
    that arrives before its discovery event still counts.
    """
    store = Store(spark, store_dir, start_from)
    discoveries_df = read_inbox_stream(spark, inbox_dir, FOUND_URLS, pace).selectExpr(
        "url", "struct(batch_seq, discovered) AS offer"
    )
    downloads_df = (
        read_inbox_stream(spark, inbox_dir, RESPONSES, pace)
        .filter(IS_SUCCESS)
        .select("url")
    )
    url_state_df = (
        discoveries_df.unionByName(downloads_df, allowMissingColumns=True)
        .groupBy("url")
        .agg(
            F.expr("min(offer) AS first_offer"),
            F.expr("bool_or(offer IS NULL) AS downloaded"),
        )
    )

    def process_batch(batch_df: DataFrame) -> None:
        # Switch to the store's session, because AQE is disabled in a stateful stream's session.
        updates_df = materialize(batch_df, spark)
        existing_df = store.read(SEEN_URLS, matching=updates_df.select("url"))
        # Materialize only the URLs whose rows may change; all later steps reuse this result.
        candidates_df = materialize(
            updates_df.join(existing_df, "url", "left")
            .filter("fetched IS NOT NULL OR first_offer IS NOT NULL")
            .selectExpr(
                "url",
                "discovered",
                "fetched",
                "first_offer.discovered AS offered",
                "downloaded",
            )
            .filter(
                "fetched IS NULL OR downloaded AND NOT fetched OR NOT discovered <=> offered"
            )
        )
        # Record new URLs before inserting them, so that a replayed batch still attributes them to this stream.
        store.append_missing(
            STREAMED_URLS,
            materialize(candidates_df.filter("fetched IS NULL").select("url")),
        )
        streamed_urls_df = _read_for_join(
            store, STREAMED_URLS, candidates_df.select("url")
        ).selectExpr("url", "true AS is_own")
        changes_df = (
            candidates_df.join(streamed_urls_df, "url", "left")
            .selectExpr(
                "url",
                "struct(discovered, fetched) AS before",
                "IF(is_own, offered, discovered) AS discovered",
                "downloaded OR fetched <=> true AS fetched",
            )
            .filter("NOT before <=> struct(discovered, fetched)")
        )
        store.patch(SEEN_URLS, changes_df.drop("before"))

    return start(url_state_df, process_batch, store, "frontier", pace)


def stream_discovery_latency(
    spark: SparkSession, inbox_dir: str, store_dir: str, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain ``discovery_latency``: the time from each URL's first discovery to its next download.

    A late-arriving discovery can make any earlier download the relevant one. All download times are
    therefore retained, as table rows rather than as an unbounded list per URL.
    """
    store = Store(spark, store_dir)
    discoveries_df = read_inbox_stream(spark, inbox_dir, FOUND_URLS, pace).select(
        "url", "found_at"
    )
    downloads_df = (
        read_inbox_stream(spark, inbox_dir, RESPONSES, pace)
        .filter(IS_SUCCESS)
        .select("url", "fetched_at")
    )

    def process_batch(batch_df: DataFrame) -> None:
        events_df = materialize(
            batch_df.groupBy("url", "fetched_at").agg(
                F.expr("min(found_at) AS found_at")
            )
        )
        store.append_missing(
            DOWNLOAD_TIMES, materialize(events_df.filter("fetched_at IS NOT NULL"))
        )
        batch_urls_df = events_df.groupBy("url").agg(
            F.expr("min(found_at) AS found_at"),
            F.expr("bool_or(fetched_at IS NOT NULL) AS downloaded"),
        )
        existing_df = _read_for_join(
            store, DISCOVERY_LATENCY, batch_urls_df.select("url")
        )
        # A URL's row changes only on its first discovery, an earlier discovery or a download.
        candidates_df = materialize(
            batch_urls_df.join(
                existing_df.selectExpr("url", "first_found_at AS before"), "url", "left"
            )
            .selectExpr("*", "least(found_at, before) AS first_found_at")
            .filter("downloaded OR NOT first_found_at <=> before")
            .select("url", "first_found_at")
            .dropna()
        )
        download_times_df = _read_for_join(
            store, DOWNLOAD_TIMES, candidates_df.select("url")
        )
        latency_df = (
            salted_join(
                download_times_df, candidates_df, ["url"], ["fetched_at"], "inner"
            )
            .unionByName(
                candidates_df, allowMissingColumns=True
            )  # Keep URLs that have no downloads
            .groupBy("url", "first_found_at")
            .agg(
                F.expr(
                    "min(fetched_at) FILTER (WHERE fetched_at >= first_found_at) AS fetched_at"
                )
            )
            .selectExpr(
                "*",
                f"{seconds_between('first_found_at', 'fetched_at')} AS wait_seconds",
            )
        )
        store.patch(DISCOVERY_LATENCY, latency_df)

    return start(
        discoveries_df.unionByName(downloads_df, allowMissingColumns=True),
        process_batch,
        store,
        "discovery_latency",
        pace,
    )


def _read_for_join(store: Store, table: Table, urls_df: DataFrame) -> DataFrame:
    """Read the rows matching ``urls_df``, or the whole table if shuffling it is cheaper than a key lookup."""
    if will_be_broadcast(urls_df):
        return store.read(table, matching=urls_df)
    if store.n_bytes(table) <= LOOKUP_COST * estimate_parquet_bytes(urls_df):
        return store.read(table)
    return store.read(table, matching=materialize(urls_df))
