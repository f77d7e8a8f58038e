"""Edge-case tests for crawl planning, price history, cleaning and market statistics."""

import math
import random
from datetime import timedelta

import pytest

from forecourt.operators import cleaning, crawl, history, market, quality
from forecourt.operators.comparables import KM_PER_YEAR, find_comparable_listings
from forecourt.operators.links import find_repost_groups
from forecourt.sources.schemas import LISTINGS, SEARCH_LISTINGS, SEARCHES
from tests.support import at, cache_key, create_df, listing, tuples

CARDS_SCHEMA = "listing_id string, fetched_at timestamp, visit_seq bigint, item_pos int, price_mad bigint"
CARS_SCHEMA = "listing_id string, brand string, model string, year int, mileage_km bigint, price_mad bigint"


def test_sample_pages_ranks_large_search_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(crawl, "PAGES_PER_BLOCK", 64)
    searches_df = create_df(
        spark,
        SEARCHES.schema,
        [(1, "é%{page}/{page}", 1, 2999, None), (2, "x", 1, 9, 0), (3, "x", 3, 2, 5)],
    )
    pages = sorted(range(1, 3000), key=lambda page: cache_key(f"42:{page}"))[:900]
    expected = [
        (1, n, page, f"é%{page}/{page}", cache_key(f"é%{page}/{page}"))
        for n, page in enumerate(pages, 1)
    ]
    assert tuples(crawl.sample_pages(searches_df)) == expected


def test_price_history_starts_new_interval_on_price_change(spark, as_if_large):
    prices = [5] * 30 + [None, 5, 0, 5, 5]
    cards = [("a", at(min(n, 32)), n, 0, price) for n, price in enumerate(prices)]
    assert tuples(
        history.build_price_history(
            create_df(
                spark, CARDS_SCHEMA, cards + cards[:3] + [("b", at(), 0, 1, None)]
            )
        )
    ) == [
        ("a", 1, 5, at(0), at(32), 31, None),
        ("a", 2, 0, at(32), at(32), 1, -5),
        ("a", 3, 5, at(32), None, 2, 5),
    ]


def test_asof_join_matches_latest_card_at_or_before_ad_fetch_time(spark, as_if_large):
    cards = [
        ("a", at(1), 9, 0, 10),
        ("a", at(2), 1, 0, 20),
        ("a", at(2), 2, 1, 30),
        ("a", at(2), 2, 0, None),
    ]
    ads = [
        ("a", at(0), "before", 10),
        ("a", at(1.5), "between", 10),
        ("a", at(2), "same", 10),
    ]
    ads += [("b", at(9), "other", 10)]
    ads = create_df(
        spark,
        "listing_id string, fetched_at timestamp, path string, price_mad bigint",
        ads,
    )
    joined_df = history.asof_join_card_prices(
        ads, create_df(spark, CARDS_SCHEMA, cards * 2)
    )
    assert tuples(joined_df.drop("listing_id", "detail_price")) == [
        ("before", None, None, None, None),
        ("between", 9, 10, 1800, True),
        ("other", None, None, None, None),
        ("same", 2, None, 0, None),
    ]


def test_repost_grouping_ignores_stock_photos(spark):
    cards = [
        ("c", ["1", "stock"]),
        ("b", ["1"]),
        ("b", ["2", "stock"]),
        ("a", ["2"]),
        ("x", ["stock"]),
        ("y", None),
    ]
    groups_df = find_repost_groups(
        create_df(spark, "listing_id string, photos array<string>", cards * 3),
        max_listings_per_photo=2,
    )
    assert tuples(groups_df) == [
        ("a", "a", 3),
        ("b", "a", 3),
        ("c", "a", 3),
        ("x", "x", 1),
        ("y", "y", 1),
    ]


@pytest.mark.parametrize(
    "raw_column, column, cases",
    [
        (
            "price_mad",
            "price_mad",
            {4_999: None, 5_000: 5_000, 5_000_000: 5_000_000, 5_000_001: None},
        ),
        (
            "brand",
            "brand",
            {" TAMBURO\u00a0\tÉolde\n": "tamburo éolde", "\u3000": None},
        ),
        (
            "year",
            "year",
            {
                " 2017\n": 2017,
                "1899": None,
                "2101": None,
                "٢٠١٧": None,
                "2017 ou avant": None,
            },
        ),
        ("doors", "doors", {"5": 5, "3/5": None, "10": None}),
        (
            "fiscal_power",
            "fiscal_power",
            {"12\u00a0 cv": 12, "7CV": None, "Plus de 30 CV": None},
        ),
        (
            "first_owner",
            "first_owner",
            {"OUI": True, "non ": False, "Ne sait pas": None},
        ),
        (
            "mileage_raw",
            "mileage_km",
            {
                62.2: 62_200,
                0.0005: 1,
                1000.5: 1_001,
                -1.0: None,
                3e6: None,
                math.nan: None,
            },
        ),
        (
            "list_time",
            "listed_at",
            {
                "2025-03-03T01:00:00.5+01:00": at() + timedelta(seconds=0.5),
                "2025-03-03T00:00Z": at(),
                "20250302T223000-0130": at(),
                **dict.fromkeys(
                    [
                        "2025-03-03T00:00:00",
                        "2025-03-03",
                        "2025-02-30T00:00:00Z",
                        "03/03/2025",
                    ]
                ),
            },
        ),
        (
            "equipment",
            "equipment",
            {("é", None, "b", "B", "b"): ["B", "b", "é"], None: []},
        ),
    ],
)
def test_cleaning_rules(spark, raw_column, column, cases):
    raw_df = create_df(
        spark,
        LISTINGS.schema,
        [listing(str(n), **{raw_column: value}) for n, value in enumerate(cases)],
    )
    assert [
        value
        for _, value in tuples(cleaning.clean_listings(raw_df), "listing_id", column)
    ] == list(cases.values())


def test_parses_relative_dates_into_posted_at(spark):
    hours_by_text = {
        "À l'instant": 0,
        " Il y a\u00a030 minutes": 0.5,
        "il y a 1 jours": 24,
    }
    hours_by_text |= {"il y a 2 mois": 1440, "il y a 1 an": 8760}
    date_texts = [
        *hours_by_text,
        "il y a 1000 jours",
        "il y a 2 moi",
        "il y a 3 jours environ",
        None,
    ]
    raw_df = create_df(
        spark,
        SEARCH_LISTINGS.schema,
        [listing(str(n), date_text=text) for n, text in enumerate(date_texts)],
    )
    timestamps = [
        posted_at
        for _, posted_at in tuples(
            cleaning.clean_search_listings(raw_df), "listing_id", "posted_at"
        )
    ]
    assert timestamps == [
        *(at(-age) for age in hours_by_text.values()),
        None,
        None,
        None,
        None,
    ]


def test_comparable_listings_match_brute_force(spark, as_if_large):
    rng = random.Random(3)

    def make_car(index):
        model, year, mileage = rng.choice(
            [
                ("crowded", 2020, 50_000),
                ("crowded", rng.randint(2018, 2021), rng.randrange(12) * 10_000),
                (
                    "spread",
                    rng.choice([1990, 2010, 2011, 2024, None]),
                    rng.randrange(400_000),
                ),
                (
                    f"rare{rng.randrange(40)}",
                    rng.randint(2000, 2024),
                    rng.choice([0, 20_000, None]),
                ),
            ]
        )
        return (
            str(index),
            "brand",
            model,
            year,
            mileage,
            rng.choice([None, 10_000 + index, 10_000 + index]),
        )

    cars = [make_car(index) for index in range(600)]
    valid_cars = [car for car in cars if None not in car[:5]]
    expected = []
    for target_id, _, target_model, target_year, target_km, _ in valid_cars:
        candidates = sorted(
            (
                abs(km - target_km) + KM_PER_YEAR * abs(year - target_year),
                other_id,
                price,
            )
            for other_id, _, model, year, km, price in valid_cars
            if model == target_model and other_id != target_id and price
        )
        expected += [
            (target_id, rank, other_id, distance, price)
            for rank, (distance, other_id, price) in enumerate(candidates[:5], 1)
        ]
    assert tuples(
        find_comparable_listings(create_df(spark, CARS_SCHEMA, cars))
    ) == sorted(expected)


def test_outliers_require_five_peers_and_price_ratio_above_two(spark):
    prices = [49, 50, 100, 100, 200, 201]
    cars = [(str(n), "b", "m", 2020, 0, price) for n, price in enumerate(prices)]
    cars += [
        ("few", "b", "m", 2021, 0, 1),
        ("no year", "b", "m", None, 0, 1),
        ("unpriced", "b", "m", 2020, 0, None),
    ]
    actual = tuples(
        market.flag_price_outliers(create_df(spark, CARS_SCHEMA, cars)),
        "listing_id",
        "group_size",
        "verdict",
    )
    assert [row[1:] for row in actual] == [
        (6, "low"),
        *[(6, "normal")] * 4,
        (6, "high"),
        (1, "unrated"),
        (0, "unrated"),
    ]


def test_field_completeness_reports_every_column_of_empty_table(spark):
    profile_df = quality.field_completeness(
        create_df(spark, LISTINGS.schema, []), "listings"
    )
    assert tuples(profile_df) == [
        ("listings", column, 0, 0, 0, 0, None) for column in sorted(LISTINGS.columns)
    ]
