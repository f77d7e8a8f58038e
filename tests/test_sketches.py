"""Check that sketches and Bloom filters stay within their documented error bounds."""

from pathlib import Path

import numpy as np
import pytest

from forecourt.jobs.summaries import URL_FILTER, publish_url_filter
from forecourt.operators import bloom, sketches
from forecourt.operators.bloom import build_url_filter, probe_url_filter
from forecourt.sources.schemas import FOUND_URLS, SEEN_URLS
from tests.support import at, append_table_file, create_df, collect_records, tuples


def test_coverage_is_within_five_percent(spark):
    cards_df = spark.range(300_000).selectExpr(
        "timestamp_seconds(id * 4) AS fetched_at",
        "IF(id % 3 = 0, 'promoted', string(id div 5 + id % 999)) AS listing_id",
    )
    cards_pdf = (
        cards_df.selectExpr("unix_seconds(fetched_at) div 86400 AS day", "listing_id")
        .toArrow()
        .to_pandas()
    )
    rows = tuples(sketches.coverage(sketches.daily_sketches(cards_df)))
    assert len(rows) == 14
    for day, (_, n_cards, *estimates) in enumerate(rows):
        exact_counts = [
            cards_pdf[cards_pdf["day"].between(start, day)]["listing_id"].nunique()
            for start in (day, day - 6, 0)
        ]
        assert n_cards == (cards_pdf["day"] == day).sum()
        assert estimates == pytest.approx(exact_counts, rel=0.05)


def test_price_percentile_rank_error_is_within_one_percent(spark):
    listings_df = spark.range(60_000).selectExpr(
        "IF(id % 3 = 0, NULL, string(id % 4)) AS fuel", "id * id % 999983 AS price_mad"
    )
    prices_by_fuel = (
        listings_df.where("price_mad >= 5000")
        .fillna("")
        .toArrow()
        .to_pandas()
        .groupby("fuel")["price_mad"]
    )
    rows = tuples(sketches.approx_price_percentiles(listings_df, ["fuel"]))
    assert [row[:2] for row in rows] == list(prices_by_fuel.size().items())
    for fuel, n, *estimates in rows:
        prices = np.sort(prices_by_fuel.get_group(fuel))
        assert np.isin(estimates, prices).all()
        assert np.searchsorted(prices, estimates) / n == pytest.approx(
            [0.1, 0.5, 0.9], abs=0.01
        )


def test_finds_frequent_urls_when_cardinality_far_exceeds_sketch_capacity(spark):
    total = 400_000
    url_case_sql = "CASE WHEN id % 500 = 0 THEN 'just enough' WHEN id % 1001 = 1 THEN 'too rare' WHEN id % 3 = 0 THEN ''"
    urls_df = spark.range(total).selectExpr(
        f"{url_case_sql} ELSE string(id) END AS url"
    )
    exact_counts = dict(tuples(urls_df.groupBy("url").count().where("count > 1")))
    rows = collect_records(sketches.find_frequent_urls(urls_df))
    assert {row["url"] for row in rows} == {"", "just enough"}
    assert all(
        abs(row["est_count"] - exact_counts[row["url"]]) <= total / 1000
        and row["total_rows"] == total
        for row in rows
    )


def test_url_filter_is_compact_with_no_false_negatives_and_few_false_positives(
    spark, inputs, store_dir
):
    seen_urls = ["", *(f"ad/{n}" for n in range(50_000))]
    new_urls = [f"ad/{n} " for n in range(20_000)]
    append_table_file(inputs, SEEN_URLS, *((url, None, False) for url in seen_urls))
    append_table_file(
        inputs,
        FOUND_URLS,
        *((1, url, None, at()) for url in seen_urls + new_urls + new_urls[:9]),
    )
    probe_results = tuples(publish_url_filter(spark, inputs, store_dir).rows)
    maybe_seen = dict(probe_results)
    assert len(probe_results) == len(seen_urls) + len(new_urls)
    assert all(maybe_seen[url] for url in seen_urls)
    assert sum(maybe_seen[url] for url in new_urls) <= len(new_urls) / 100
    bytes_written = sum(
        file.stat().st_size
        for file in Path(store_dir, URL_FILTER.name).rglob("*")
        if file.is_file()
    )
    assert bytes_written <= 4 * len(seen_urls) + 1024


def test_empty_url_filter_matches_nothing(spark):
    url_filter = build_url_filter(create_df(spark, "url string", []))
    assert tuples(
        probe_url_filter(create_df(spark, "url string", [("a",)]), url_filter)
    ) == [("a", False)]


@pytest.mark.parametrize(
    ("max_words", "least", "most"), [(2**25, 0, 0.01), (100, 0.3, 0.6), (99, 1, 1)]
)
def test_bloom_split_preserves_all_rows_at_any_saturation(
    spark, monkeypatch, max_words, least, most
):
    monkeypatch.setattr(bloom, "MAX_BROADCAST_WORDS", max_words)
    candidates, unmatched = map(
        tuples, bloom.bloom_split(spark.range(22_000), spark.range(2_000))
    )
    assert sorted(candidates + unmatched) == [(n,) for n in range(22_000)]
    assert all(n >= 2_000 for n, in unmatched)
    assert least <= (len(candidates) - 2_000) / 20_000 <= most
