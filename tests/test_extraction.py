"""Tests for extracting listing rows from pages. Sellers, phone numbers and malformed payloads are synthetic."""

import pytest

from forecourt.operators import ads, cards
from forecourt.operators.payloads import extract_payloads
from forecourt.plans.extraction import queries
from forecourt.sources.schemas import (
    DETAIL_PAGES,
    LISTINGS,
    PAGE_CACHE,
    SEARCH_LISTINGS,
    SEARCH_VISITS,
)
from forecourt.sources.tables import read_table
from tests.support import (
    make_ad_page,
    at,
    card,
    append_table_file,
    create_df,
    page,
    get_physical_plan,
    collect_records,
    search_page,
    settings,
    tuples,
)

SELLER = {
    "type": "PRIVATE",
    "numberOfActiveAds": 3,
    "name": "SECRET",
    "phone": "SECRET",
}


def pages(spark, *html_docs):
    rows = [(n, f"{n}.html", None, 7, html) for n, html in enumerate(html_docs)]
    return create_df(
        spark, "n int, path string, url string, search_page bigint, html string", rows
    )


def test_payload_must_be_exactly_one_json_value(spark):
    kind_by_payload = {
        ' {"a": "&amp;"}\n': "other",
        "null": "other",
        '{"a": 1, "a": 2}': "other",
        '{"props": {"pageProps": {"apolloState": {}}}}': "detail",
        '{"props": {"pageProps": {"apolloState": []}}}': "other",
        '{"props": {"pageProps": {"apolloState": {}, "componentProps": {"ads": {"ads": []}}}}}': "search",
        '{"props": {"pageProps": {"componentProps": {"ads": {"ads": "[]"}}}}}': "other",
        **dict.fromkeys(
            [
                "",
                "{} junk",
                "{} {}",
                "{},{}",
                "{}]",
                '{"a": ',
                "{'a': 1}",
                "NaN",
                "[" * 9999,
            ],
            "unusable",
        ),
        **dict.fromkeys([r'{},"<\/script>"', r'{},"<\/script>"]'], "unusable"),
    }
    payloads_df = extract_payloads(
        pages(
            spark,
            *(f"<script id=__NEXT_DATA__>{text}</script>" for text in kind_by_payload),
        )
    )
    expected = [
        (n, kind, None if kind == "unusable" else text)
        for n, (text, kind) in enumerate(kind_by_payload.items())
    ]
    assert tuples(payloads_df, "n", "kind", "payload") == expected


def test_extracts_payload_after_self_closing_title_or_style(spark):
    prefixes = [
        '<svg><title/><path d="M0"/></svg>',
        "<svg><style /></svg>",
        '<title lang="a/">',
        "<textarea/>",
    ]
    payloads_df = extract_payloads(
        pages(spark, *(prefix + search_page() for prefix in prefixes))
    )
    assert [kind for _, kind in tuples(payloads_df, "n", "kind")] == [
        "search",
        "search",
        "unusable",
        "unusable",
    ]


def test_duplicate_json_keys_are_enabled_by_entry_points_not_operators(spark, inputs):
    append_table_file(
        inputs,
        PAGE_CACHE,
        ("key", at(), '<script id=__NEXT_DATA__>{"a": 1, "a": 2}</script>'),
    )
    with settings(spark, {"spark.sql.variant.allowDuplicateKeys": "false"}):
        extract_payloads(pages(spark))
        assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"
        assert tuples(queries.extract_payloads(spark, inputs), "kind") == [("other",)]


def test_complete_card_maps_all_columns_without_seller_pii(spark):
    entries = [
        {"key": "regdate", "value": 2017},
        {"key": "mileage_exact", "value": 120, "fullValue": "120,000 km"},
        {"key": "bv", "value": "Manuelle"},
        {"key": "fuel", "value": "Essence"},
        {"key": "fuel", "value": "Diesel"},
    ]
    full_card = card(
        1001,
        "85000",
        href="ad/1",
        subject="[Promo] citadine",
        location="Rabat",
        cityId=12,
        areaId="7",
    )
    full_card |= {
        "date": "hier",
        "isShop": False,
        "isPremium": True,
        "isUrgent": 1,
        "isHighlighted": None,
    }
    full_card |= {
        "images": ["a", None],
        "category": {"id": "10"},
        "seller": SELLER,
        "params": {"secondary": entries},
    }
    listings_df = cards.search_listings(
        pages(spark, search_page(full_card)), scraped_at=at()
    ).drop("item_pos")
    assert listings_df.dtypes == list(SEARCH_LISTINGS.types.items())
    assert tuples(listings_df) == [
        (
            "1001",
            "ad/1",
            at(),
            7,
            "[Promo] citadine",
            85_000,
            "2017",
            120_000,
            "120,000 km",
            "Manuelle",
            "Diesel",
        )
        + (
            "Rabat",
            "12",
            "7",
            "PRIVATE",
            False,
            True,
            None,
            None,
            None,
            2,
            "hier",
            "10",
            [],
        )
    ]


def test_card_extraction_skips_non_objects_and_uses_first_truthy_id(spark):
    items = [
        {"listId": 0, "id": "a"},
        7,
        None,
        '{"id": "text"}',
        [],
        {"listId": "0", "id": "b"},
        {},
        {"id": " c "},
    ]
    invalid_pages = [
        None,
        "",
        page({}),
        page({"componentProps": {"ads": {"ads": None}}}),
        search_page(card(1))[:-40],
    ]
    pages_df = pages(spark, search_page(*items), *invalid_pages)
    assert tuples(cards.identify_cards(pages_df, ["n"])) == [
        (0, 0, "a", "id"),
        (0, 5, "0", "listId"),
        (0, 6, "", None),
        (0, 7, " c ", "id"),
    ]
    assert [
        n
        for _, n in tuples(
            cards.extract_page_listing_ids(pages_df, ["n"]), "n", "n_listings"
        )
    ] == [3, None, 0, 0, 0, 0]


def test_matches_json_keys_with_unicode_escapes(spark):
    search_html = search_page(card(1)).replace("componentProps", r"component\u0050rops")
    ad_html = make_ad_page({"listId": 2}).replace(
        "getPublishedAd", r"\u0067etPublishedAd"
    )
    assert tuples(
        cards.search_listings(pages(spark, search_html, ad_html)), "listing_id"
    ) == [("1",)]
    assert tuples(
        ads.parse_detail_listings(pages(spark, search_html, ad_html)), "listing_id"
    ) == [("2",)]


def test_card_parse_errors_are_based_on_raw_values(spark):
    def make_mileage_params(*texts):
        return {
            "secondary": [
                "badge",
                *({"key": "mileage_exact", "fullValue": text} for text in texts),
            ]
        }

    items = [
        card(1, 0),
        card(2, "Sur demande", params=None),
        {"id": 3, "price": [], "images": "none"},
        card(4, 1.9, params=make_mileage_params("N/A", None, "5 km")),
        card(5, None, params=make_mileage_params("5 km", None)),
    ]
    listings_df = cards.search_listings(pages(spark, search_page(*items)))
    assert tuples(
        listings_df,
        "listing_id",
        "url",
        "price_mad",
        "mileage_km",
        "n_photos",
        "parse_errors",
    ) == [
        ("1", "", 0, None, 0, []),
        ("2", "", None, None, 0, []),
        ("3", "", None, None, 0, ["no_price"]),
        ("4", "", 1, 5, 0, ["bad_mileage", "bad_mileage"]),
        ("5", "", None, None, 0, ["no_price", "bad_mileage"]),
    ]


def test_complete_ad_maps_all_columns_without_seller_pii(spark):
    text_params = {
        "fuel": "Diesel",
        "brand": "B",
        "model": "M",
        "pfiscale": "6 CV",
        "auto_condition": "Bon",
    }
    text_params |= {
        "v_origin": "Importée",
        "first_owner": "Oui",
        "regdate": "2017",
        "bv": "Manuelle",
    }
    ad = {
        "listId": 1001,
        "title": "Citadine 0600000001",
        "description": "Tel 06 00 00 00 01",
        "listTime": "hier",
        "sellerType": "PRIVATE",
        "isPremium": True,
        "price": {"withoutCurrency": 85000.75, "withCurrency": "85 000 DH"},
        "location": {"city": {"__ref": "City:12"}, "area": {"name": "Centre"}},
        "seller": SELLER,
        "media": {"images": [], "defaultImage": {"url": "1.jpg"}},
        "params": {
            "primary": [
                {"id": "fuel", "textValue": "GPL"},
                {"id": "mileage_exact", "numericValue": 120, "unit": "km"},
            ],
            "secondary": [
                {"id": "doors", "numericValue": 5},
                *({"id": k, "textValue": v} for k, v in text_params.items()),
            ],
            "extra": [
                {"id": "abs", "booleanValue": True},
                {"id": "gps", "booleanValue": 0},
                {"booleanValue": "false"},
            ],
        },
    }
    html = make_ad_page({"__ref": "Ad:9"}, {"Ad:9": ad, "City:12": {"name": "Rabat"}})
    listings_df = ads.parse_detail_listings(
        pages(spark, html), keep=[], scraped_at=at()
    )
    assert listings_df.dtypes == list(LISTINGS.types.items())
    assert tuples(listings_df) == [
        (
            "1001",
            "0.html",
            at(),
            "Citadine 0600000001",
            "Tel [PHONE]",
            85_000,
            "85 000 DH",
            "B",
            "M",
            "2017",
            120.0,
        )
        + (
            "km",
            "Diesel",
            "Manuelle",
            "5",
            "6 CV",
            "Bon",
            "Importée",
            "Oui",
            "Rabat",
            "Centre",
            "PRIVATE",
            3,
            True,
        )
        + (None, "hier", 1, ["abs", None], [])
    ]


def test_extracts_ad_from_first_matching_query_in_document_order(spark):
    def make_query_page(**queries):
        return page({"apolloState": {"ROOT_QUERY": queries}})

    suggestion = {"ad": {"listId": "suggestion"}}
    cases = {
        make_query_page(
            z_getPublishedAd={"ad": {"adId": "a"}}, getPublishedAd=suggestion
        ): ("a", "identified"),
        make_query_page(
            z_getPublishedAd={"error": "gone"}, getPublishedAd=suggestion
        ): (None, "rejected"),
        make_query_page(getpublishedad=suggestion): (None, "rejected"),
        make_ad_page({"__ref": "A"}, {"A": {"__ref": "B"}, "B": {"listId": 1}}): (
            "",
            "no_id",
        ),
        make_ad_page({"title": None}): ("", "no_id"),
        **{
            make_ad_page(ad): (None, "rejected")
            for ad in (None, {}, [1], '{"listId": 1}', {"__ref": "nowhere"})
        },
        **dict.fromkeys(
            [None, "", search_page(card(1)), page({"apolloState": None})],
            (None, "rejected"),
        ),
    }
    actual = tuples(
        ads.classify_parse_outcomes(pages(spark, *cases), ["n"]),
        "n",
        "listing_id",
        "outcome",
    )
    assert [row[1:] for row in actual] == list(cases.values())


def test_references_resolve_one_level_within_same_page(spark):
    key = """City:{"id":"l'1.2"}[0]"""

    def make_city_page(city, entity=None):
        return make_ad_page(
            {"location": {"city": city}},
            {key: entity, "far": {"name": "Far"}} if entity else {},
        )

    cases = {
        make_city_page({"__ref": key}, {"name": "One"}): ("One", "pointer"),
        make_city_page({"__ref": key}, {"name": "Two"}): ("Two", "pointer"),
        make_city_page({"__ref": key}, {"__ref": "far"}): (None, "pointer"),
        make_city_page({"__ref": key, "name": "Beside"}): (None, "dangling"),
        make_city_page({"name": "Here"}): ("Here", "inline"),
        **{make_city_page(city): (None, "absent") for city in ({}, None, "Rabat")},
    }
    actual = tuples(
        ads.resolve_locations(ads.published_ads(pages(spark, *cases), ["n"])),
        "n",
        "city",
        "city_via",
    )
    assert [row[1:] for row in actual] == list(cases.values())


def test_duplicate_attributes_keep_last_entry_even_if_null(spark):
    params = {
        "primary": [
            None,
            "badge",
            {"textValue": "no id"},
            {"id": "brand", "textValue": "B"},
        ],
        "secondary": [
            {"id": "brand"},
            {"id": "doors", "textValue": "", "numericValue": 5},
            {"id": "mileage_exact", "textValue": "beaucoup", "unit": "km"},
        ],
        "extra": [{"id": "abs", "booleanValue": False}],
    }
    minimal_ad = {
        "params": None,
        "description": "",
        "seller": {"__ref": "S"},
        "media": {"defaultImage": {}},
    }
    listings_df = ads.parse_detail_listings(
        pages(
            spark,
            make_ad_page({"params": params}),
            make_ad_page(minimal_ad, {"S": SELLER}),
        )
    )
    records = collect_records(listings_df.drop("scraped_at", "url"))
    non_null_by_path = {
        row["path"]: {
            column: value for column, value in row.items() if value is not None
        }
        for row in records
    }
    common_fields = {"listing_id": "", "n_photos": 0}
    assert non_null_by_path == {
        "0.html": {
            "path": "0.html",
            **common_fields,
            "doors": "",
            "mileage_unit": "km",
            "parse_errors": ["no_price"],
        },
        "1.html": {
            "path": "1.html",
            **common_fields,
            "parse_errors": ["no_price", "no_mileage"],
        },
    }


@pytest.mark.parametrize(
    "table, parse",
    [(SEARCH_VISITS, cards.search_listings), (DETAIL_PAGES, ads.identified_listings)],
)
def test_parses_each_page_once_without_shuffle_or_python_udf(
    spark, data_dir, table, parse
):
    plan = get_physical_plan(
        parse(read_table(spark, data_dir, table)).filter(
            "price_mad > 0 AND fuel = 'Diesel'"
        )
    )
    assert plan.count("parseJson(") == plan.count(r"\A(?:[^<]+|") == 1
    assert "Exchange" not in plan
    assert "Python" not in plan
