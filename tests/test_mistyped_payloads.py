"""Test queries against payloads in which each value is replaced, in turn, by every JSON type.

The pages are synthetic and intentionally corrupted. They must not cause a job to fail, and each
query's results must match those of its reference SQL in DuckDB.
"""

from collections.abc import Iterator

import pytest

from forecourt.cli import discover_queries
from forecourt.plans.cross_check import load_duckdb_sql
from forecourt.sources.schemas import DETAIL_PAGES, PAGE_CACHE, RESPONSES, SEARCH_VISITS
from tests.support import (
    assert_same_rows,
    at,
    card,
    append_table_file,
    page,
    run_in_duckdb,
    visit,
)

REPLACEMENTS = [
    None,
    True,
    False,
    0,
    7,
    -1.5,
    "",
    "0",
    "true",
    "12.7",
    '{"name": "x"}',
    [],
    [{}],
    {},
    {"name": 1},
]

CARD = card(
    1,
    85_000,
    id="a",
    href="ad/1",
    subject="Citadine",
    cityId="2",
    isShop=True,
    images=["1.jpg"],
) | {
    "category": {"id": "3"},
    "seller": {"type": "STORE"},
    "params": {
        "secondary": [
            {"key": "fuel", "value": "Diesel"},
            {"key": "mileage_exact", "fullValue": "5 km"},
        ]
    },
}
AD = {
    "listId": 1,
    "adId": "a",
    "title": "Citadine",
    "description": "Tel 0600000001",
    "isUrgent": False,
    "price": {"withoutCurrency": 85_000, "withCurrency": "85 000 DH"},
    "location": {"city": {"__ref": "7"}, "area": {"name": "Centre"}},
    "seller": {"numberOfActiveAds": 2},
    "media": {"images": [], "defaultImage": {"url": "1.jpg"}},
    "params": {
        "primary": [{"id": "doors", "textValue": "3", "numericValue": 5}],
        "secondary": [
            {
                "id": "mileage_exact",
                "textValue": None,
                "numericValue": 120,
                "unit": "km",
            }
        ],
        "extra": [{"id": "abs", "booleanValue": True}],
    },
}
ENTITIES = {
    "ROOT_QUERY": {"getPublishedAd": {"ad": {"__ref": "0"}}},
    "0": AD,
    "7": {"name": "Rabat"},
}


def generate_corrupted_variants(value: object) -> Iterator[object]:
    """Yield every variant of a JSON value with one node replaced or one object key removed."""
    yield from REPLACEMENTS
    if isinstance(value, dict):
        for key, child in value.items():
            yield {k: v for k, v in value.items() if k != key}
            yield from (
                {**value, key: corrupted}
                for corrupted in generate_corrupted_variants(child)
            )
    elif isinstance(value, list):
        for index, child in enumerate(value):
            yield from (
                [*value[:index], corrupted, *value[index + 1 :]]
                for corrupted in generate_corrupted_variants(child)
            )


@pytest.fixture(scope="module")
def corrupted_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corrupted"))
    search_pages = [
        page(props)
        for props in generate_corrupted_variants(
            {"componentProps": {"ads": {"ads": [CARD]}}}
        )
    ]
    detail_pages = [
        page(props) for props in generate_corrupted_variants({"apolloState": ENTITIES})
    ]
    append_table_file(
        folder, SEARCH_VISITS, *(visit(n, html) for n, html in enumerate(search_pages))
    )
    append_table_file(
        folder,
        DETAIL_PAGES,
        *((str(n), None, at(), html) for n, html in enumerate(detail_pages)),
    )
    append_table_file(
        folder,
        PAGE_CACHE,
        *((str(n), at(), html) for n, html in enumerate(search_pages + detail_pages)),
    )
    append_table_file(folder, RESPONSES)
    return folder


@pytest.mark.parametrize(
    "name",
    [
        "extract_payloads",
        "identify_search_cards",
        "search_page_listings",
        "normalize_mileage",
        "page_yield",
        "select_published_ads",
        "detail_page_listings",
        "resolve_ad_locations",
        "redact_phones",
        "attribute_drift",
    ],
)
def test_query_matches_duckdb_on_corrupted_pages(spark, corrupted_dir, name):
    actual = discover_queries()[name](spark, corrupted_dir).toArrow()
    assert_same_rows(actual, run_in_duckdb(load_duckdb_sql(name), corrupted_dir))
