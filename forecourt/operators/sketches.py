"""Approximate aggregations using compact, mergeable sketches."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.times import utc_date
from forecourt.operators.cleaning import IS_PLAUSIBLE_PRICE

# 2^15 registers take at most 32 KB and give a standard error of about 0.6%.
HLL_PRECISION = 15


def daily_sketches(cards: DataFrame) -> DataFrame:
    """Compute the exact ``n_cards`` and a HyperLogLog ``sketch`` of listing IDs for each UTC ``day``."""
    return cards.groupBy(F.expr(f"{utc_date('fetched_at')} AS day")).agg(
        F.expr("count(listing_id) AS n_cards"),
        F.expr(f"hll_sketch_agg(listing_id, {HLL_PRECISION}) AS sketch"),
    )


def coverage(sketches: DataFrame) -> DataFrame:
    """Estimate daily, rolling 7-day and cumulative distinct listing counts from daily sketches alone.

    A day may have several sketches. The windows operate on one row per calendar day.
    """
    merged_sketches = sketches.groupBy("day").agg(
        F.expr("sum(n_cards) AS n_cards"), F.expr("hll_union_agg(sketch) AS sketch")
    )

    def build_distinct_count_expr(lookback: str) -> str:
        return f"hll_sketch_estimate(hll_union_agg(sketch) OVER (ORDER BY unix_date(day) RANGE {lookback} PRECEDING))"

    return merged_sketches.filter("n_cards > 0").selectExpr(
        "day",
        "n_cards",
        "hll_sketch_estimate(sketch) AS unique_day",
        f"{build_distinct_count_expr('6')} AS unique_week",
        f"{build_distinct_count_expr('UNBOUNDED')} AS unique_total",
    )


def approx_price_percentiles(
    listings: DataFrame, group_by: Sequence[str], rank_error: float = 0.001
) -> DataFrame:
    """Estimate p10, p50 and p90 prices per group. ``group_by`` columns are strings, with null treated as ``''``."""
    return (
        listings.filter(IS_PLAUSIBLE_PRICE)
        .fillna("", list(group_by))
        .groupBy(*group_by)
        .agg(
            F.expr("count(*) AS n_listings"),
            F.expr(
                f"percentile_approx(price_mad, array(0.1, 0.5, 0.9), {math.ceil(1 / rank_error)}) AS prices"
            ),
        )
        .selectExpr(
            *group_by,
            "n_listings",
            "prices[0] AS p10",
            "prices[1] AS p50",
            "prices[2] AS p90",
        )
    )


def find_frequent_urls(
    discovered_urls: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Find, in one pass, all URLs in at least ``min_share`` of the rows, excluding any below half that share.

    A frequent-items sketch with m counters has an error of at most 3.5 / m of the row count. It is sized to
    keep the error within ``min_share / 4``, so a threshold of ``0.75 * min_share`` separates the two cases.
    """
    n_counters = math.ceil(4 * 3.5 / min_share)
    max_candidates = math.ceil(2 / min_share)
    return (
        discovered_urls.selectExpr(
            f"approx_top_k(url, {max_candidates}, {n_counters}) AS top",
            "count(*) AS total_rows",
        )
        .selectExpr("inline(top) AS (url, est_count)", "total_rows")
        .filter(f"est_count >= {0.75 * min_share} * total_rows")
    )
