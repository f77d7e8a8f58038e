"""Listing history derived from repeated observations, which the deduplicated tables do not retain.

Promoted ads appear on most pages and skew the data, so no operator here sorts a listing's observations in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.times import seconds_between, utc_date
from forecourt.operators.crawl import explode_listing_ids
from forecourt.operators.skew import salted_join
from forecourt.operators.windows import (
    next_non_null,
    group_sum,
    apply_blockwise_window,
    previous_non_null,
    running_sum,
    with_range_blocks,
)
from forecourt.sources.scratch import materialize


def build_price_history(cards: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per listing and price period, ignoring cards without a price."""
    order_by = ["fetched_at", "visit_seq", "item_pos"]
    observations = (
        cards.filter("price_mad IS NOT NULL")
        .select("listing_id", *order_by, "price_mad")
        .distinct()
    )
    numbered = apply_blockwise_window(
        with_range_blocks(observations, "listing_id", *order_by),
        ["listing_id"],
        order_by,
        place=running_sum("1"),
        total=group_sum("1"),
        price_before=previous_non_null("price_mad"),
    )
    # Keep the first observation of each period; a period ends where the next one starts.
    period_starts = materialize(numbered.filter("NOT price_mad <=> price_before"))
    periods = apply_blockwise_window(
        period_starts,
        ["listing_id"],
        ["place"],
        version=running_sum("1"),
        next=next_non_null("struct(place, fetched_at)"),
    )
    return periods.selectExpr(
        "listing_id",
        "int(version) AS version",
        "price_mad",
        "fetched_at AS valid_from",
        "next.fetched_at AS valid_to",
        "coalesce(next.place, total + 1) - place AS n_sightings",
        "try_subtract(price_mad, price_before) AS change_mad",
    )


def price_drops(cards: DataFrame, known_prices: DataFrame) -> DataFrame:
    """Return cards priced below the listing's previous price, taken from an earlier card or ``known_prices``.

    A known price's ``visit_seq`` and ``item_pos`` identify its source card. Cards up to and including
    that one are skipped as already processed. Both columns are null for a price that precedes all cards.
    """
    order_by = ["visit_seq", "item_pos", "is_known"]
    timeline = cards.selectExpr("*", "false AS is_known").unionByName(
        known_prices.selectExpr("*", "true AS is_known"), allowMissingColumns=True
    )
    with_previous_price = apply_blockwise_window(
        with_range_blocks(timeline, "listing_id", *order_by),
        ["listing_id"],
        order_by,
        old_price=previous_non_null("price_mad"),
        is_old_news=next_non_null("nullif(is_known, false)"),
    )
    return with_previous_price.filter(
        "NOT is_known AND is_old_news IS NULL AND price_mad < old_price"
    ).selectExpr(
        "listing_id",
        "visit_seq",
        "item_pos",
        "fetched_at AS seen_at",
        "old_price",
        "price_mad AS new_price",
    )


def listing_lifetimes(cards: DataFrame, ads: DataFrame) -> DataFrame:
    """Summarize each listing's lifetime, counts and longest gap from ``(listing_id, fetched_at)`` observations."""
    observations = cards.selectExpr(
        "listing_id", "fetched_at", "true AS is_card"
    ).union(ads.selectExpr("listing_id", "fetched_at", "false"))
    daily_stats = observations.groupBy(
        "listing_id", F.expr(f"{utc_date('fetched_at')} AS day")
    ).agg(
        F.expr("min(fetched_at) AS first_seen"),
        F.expr("max(fetched_at) AS last_seen"),
        F.expr("count_if(is_card) AS n_cards"),
        F.expr("count_if(NOT is_card) AS n_pages"),
    )
    # Each window partition has one row per calendar day, regardless of how often the listing was seen.
    gaps = daily_stats.selectExpr(
        "*",
        "datediff(day, lag(day) OVER (PARTITION BY listing_id ORDER BY day)) AS gap",
    )
    return gaps.groupBy("listing_id").agg(
        F.expr("min(first_seen) AS first_seen"),
        F.expr("max(last_seen) AS last_seen"),
        F.expr("sum(n_cards) AS n_cards"),
        F.expr("sum(n_pages) AS n_pages"),
        F.expr("int(count(*)) AS days_seen"),
        F.expr("datediff(max(day), min(day)) AS span_days"),
        F.expr("coalesce(max(gap), 0) AS longest_gap_days"),
    )


def run_churn(visits: DataFrame) -> DataFrame:
    """Count new, retained and removed listings in each run relative to the previous run of the same search.

    ``visits`` has one row per visit with its ``listing_ids``, and is read several times.
    """
    run_key = ["search_id", "run_id"]
    run_listings = materialize(
        explode_listing_ids(visits, *run_key).drop("item_pos").distinct()
    )
    runs = (
        visits.groupBy(*run_key)
        .agg(
            F.expr("min(fetched_at) AS started_at"),
            F.expr("count_if(n_listings IS NULL) AS failed_visits"),
        )
        .join(
            run_listings.groupBy(*run_key).agg(F.expr("count(*) AS n_listings")),
            run_key,
            "left",
        )
        .fillna({"n_listings": 0})
    )
    runs = materialize(
        apply_blockwise_window(
            with_range_blocks(runs, "search_id", "started_at", "run_id"),
            ["search_id"],
            ["started_at", "run_id"],
            previous_run_id=previous_non_null("run_id"),
            n_before=previous_non_null("n_listings"),
        )
    )
    previous_listings = run_listings.withColumnRenamed("run_id", "previous_run_id")
    retained_counts = (
        salted_join(
            run_listings,
            runs.select(*run_key, "previous_run_id"),
            run_key,
            ["listing_id"],
            "inner",
        )
        .join(previous_listings, previous_listings.columns, "left_semi")
        .groupBy(*run_key)
        .agg(F.expr("count(*) AS n_kept"))
    )
    return (
        runs.join(retained_counts, run_key, "left")
        .fillna({"n_kept": 0, "n_before": 0})
        .selectExpr(
            *run_key,
            "previous_run_id",
            "n_listings",
            "n_kept",
            "n_listings - n_kept AS n_new",
            "n_before - n_kept AS n_gone",
            "failed_visits",
        )
    )


def asof_join_card_prices(ads: DataFrame, cards: DataFrame) -> DataFrame:
    """As-of join each ad page to its listing's latest card fetched at or before the page.

    Pages and cards are unioned into one timeline per listing and cards are forward-filled, which
    avoids a many-to-many join. Ties are broken by the latest visit, then the lowest ``item_pos``.
    """
    deduplicated_cards = cards.groupBy("listing_id", "fetched_at").agg(
        F.expr(
            "max_by(struct(visit_seq, price_mad, fetched_at), struct(visit_seq, -item_pos)) AS card"
        )
    )
    pages = ads.select("listing_id", "fetched_at", "path", "price_mad")
    timeline = materialize(
        deduplicated_cards.unionByName(pages, allowMissingColumns=True)
    )
    # Cards have a null path and nulls sort first, so a card precedes pages with the same timestamp.
    order_by = ["fetched_at", "path"]
    matched = apply_blockwise_window(
        with_range_blocks(timeline, "listing_id", *order_by),
        ["listing_id"],
        order_by,
        latest=previous_non_null("card"),
    )
    return matched.filter("path IS NOT NULL").selectExpr(
        "path",
        "listing_id",
        "price_mad AS detail_price",
        "latest.visit_seq",
        "latest.price_mad AS card_price",
        f"{seconds_between('latest.fetched_at', 'fetched_at')} AS card_age_seconds",
        "price_mad = latest.price_mad AS same_price",
    )
