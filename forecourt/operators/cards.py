"""Parse search pages into listings. A *card* is one ad's summary on a search page.

Extraction runs in one stage without a shuffle and parses each page once. Callers declare the card fields
they need and only those are decoded; the seller's name and phone fields are never requested.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from forecourt.functions.lists import find_first_by_name, photo_count, quality_tags
from forecourt.functions.text import parse_mileage_km
from forecourt.functions.times import timestamp_literal
from forecourt.functions.variants import (
    as_boolean,
    as_integer,
    as_text,
    first_truthy,
    is_present,
    is_truthy,
    string_or_null,
)
from forecourt.operators.payloads import (
    CARDS_PATH,
    may_contain,
    payload_field,
    with_payload,
)
from forecourt.sources.schemas import SEARCH_LISTINGS

# Listing column -> source card field or attribute key.
CARD_TEXTS = {
    "title": "subject",
    "city": "location",
    "city_id": "cityId",
    "area_id": "areaId",
    "date_text": "date",
}
CARD_FLAGS = {
    "is_shop": "isShop",
    "is_premium": "isPremium",
    "is_urgent": "isUrgent",
    "is_highlighted": "isHighlighted",
    "is_car_checked": "isCarChecked",
}
CARD_ATTRIBUTES = {"year": "regdate", "transmission": "bv", "fuel": "fuel"}
MILEAGE_ATTRIBUTE = "mileage_exact"

# The segment of the cards' JSON path that is unique to search pages.
_SEARCH_PAGE_KEY = "componentProps"

_LINK_FIELD = "href: variant"
_PRICE_FIELD = "price: struct<value: variant>"
_PARAMS_FIELD = "params: struct<secondary: array<struct<key: string, value: variant, fullValue: variant>>>"
_LISTING_FIELDS = (
    _LINK_FIELD,
    _PRICE_FIELD,
    _PARAMS_FIELD,
    "images: array<struct<>>",
    "seller: struct<type: variant>",
    "category: struct<id: variant>",
    *(f"{name}: variant" for name in [*CARD_TEXTS.values(), *CARD_FLAGS.values()]),
)

_LISTING_ID = first_truthy("card.listId", "card.id")
_URL = f"coalesce({as_text('card.href')}, '')"
_PRICE = as_integer("card.price.value")


def explode_search_items(
    pages: DataFrame, keep: Sequence[str], *fields: str
) -> DataFrame:
    """Explode pages into one row per card with the ``keep`` columns, ``item_pos``, ``card`` and ``listing_id``.

    ``card`` holds the ids and the declared ``fields``; ``listing_id`` is ``''`` for a card without
    an id. Non-object array elements are dropped but still count towards ``item_pos``.
    """
    # Spark pushes this filter down to the scan, so other page types are neither shuffled nor parsed.
    return (
        with_payload(pages.filter(may_contain(_SEARCH_PAGE_KEY)))
        .selectExpr(*keep, f"posexplode({_cards_expr(*fields)}) AS (item_pos, card)")
        .filter("card IS NOT NULL")
        .selectExpr("*", f"{_LISTING_ID} AS listing_id")
    )


def identify_cards(pages: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Return each card's ``listing_id`` and the ``id_field`` it came from."""
    id_field = f"CASE WHEN {is_truthy('card.listId')} THEN 'listId' WHEN listing_id <> '' THEN 'id' END"
    return explode_search_items(pages, keep).selectExpr(
        *keep, "item_pos", "listing_id", f"{id_field} AS id_field"
    )


def extract_page_listing_ids(pages: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Return each page's ``listing_ids`` in card order (``''`` for a missing id) and ``n_listings``.

    Both are null for a failed fetch. An empty, blocked or malformed page has zero listings.
    """
    ids = f"IF(html IS NULL, NULL, coalesce(transform({_cards_expr()}, card -> {_LISTING_ID}), array()))"
    return (
        with_payload(pages)
        .selectExpr(*keep, f"{ids} AS listing_ids")
        .selectExpr(
            "*", "bigint(array_size(array_remove(listing_ids, ''))) AS n_listings"
        )
    )


def search_listings(
    pages: DataFrame, keep: Sequence[str] = (), scraped_at: datetime | None = None
) -> DataFrame:
    """Parse each card with an id into a listing row, with the ``keep`` columns and ``item_pos`` first.

    ``pages`` must have ``html`` and ``search_page``. Listings are neither deduplicated nor filtered by
    quality tags. Mileage is parsed from the text because the numeric value has no fixed unit.
    """
    # Cast the scalar fields first, so that less data passes through the slower array operations.
    cards = pivot_search_params(
        _explode_cards_with_id(pages, [*keep, "search_page"], *_LISTING_FIELDS)
    ).selectExpr(
        "* EXCEPT (card)",
        f"{_URL} AS url",
        f"{timestamp_literal(scraped_at)} AS scraped_at",
        f"{_PRICE} AS price_mad",
        f"{is_present('card.price.value')} AS has_price",
        f"{as_text('card.seller.type')} AS seller_type",
        f"{as_text('card.category.id')} AS category_id",
        f"bigint({photo_count('card.images')}) AS n_photos",
        *(
            f"{as_text(f'card.{name}')} AS {column}"
            for column, name in CARD_TEXTS.items()
        ),
        *(
            f"{as_boolean(f'card.{name}')} AS {column}"
            for column, name in CARD_FLAGS.items()
        ),
        "card.params.secondary AS entries",
    )
    mileages = f"""transform(
        transform(filter(entries, entry -> entry.key = '{MILEAGE_ATTRIBUTE}'), entry -> {as_text("entry.fullValue")}),
        text -> struct(text AS text, {parse_mileage_km("text")} AS km))"""
    n_parse_failures = "array_size(mileages) - array_size(array_compact(mileages.km))"
    derived = {
        "mileage_km": "try_element_at(mileages, -1).km",
        "mileage_text": "try_element_at(mileages, -1).text",
        "parse_errors": quality_tags(
            no_price="NOT has_price", bad_mileage=n_parse_failures
        ),
    }
    columns = (
        f"{derived.get(column, column)} AS {column}"
        for column in SEARCH_LISTINGS.columns
    )
    return cards.selectExpr("*", f"{mileages} AS mileages").selectExpr(
        *keep, "item_pos", *columns
    )


def pivot_search_params(
    cards: DataFrame, mapping: Mapping[str, str] = CARD_ATTRIBUTES
) -> DataFrame:
    """Add a text column per ``mapping`` entry, using the card's last attribute with that key."""
    values = "reverse(card.params.secondary.value)"
    keys = "reverse(card.params.secondary.key)"
    pivoted = cards.selectExpr(
        "*",
        *(
            f"{find_first_by_name(values, keys, key)} AS {name}"
            for name, key in mapping.items()
        ),
    )
    return pivoted.selectExpr(
        *cards.columns, *(f"{as_text(name)} AS {name}" for name in mapping)
    )


def extract_card_attributes(
    pages: DataFrame, keep: Sequence[str], mapping: Mapping[str, str] = CARD_ATTRIBUTES
) -> DataFrame:
    """Return ``item_pos``, ``listing_id`` and the attributes in ``mapping`` for each card with an id."""
    return pivot_search_params(
        _explode_cards_with_id(pages, keep, _PARAMS_FIELD), mapping
    ).drop("card")


def extract_card_ids(pages: DataFrame) -> DataFrame:
    """Return ``listing_id`` for each card with an id."""
    return _explode_cards_with_id(pages, []).select("listing_id")


def extract_card_prices(pages: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Return ``item_pos``, ``listing_id`` and ``price_mad`` for each card with an id."""
    cards = _explode_cards_with_id(pages, keep, _PRICE_FIELD)
    return cards.selectExpr(*keep, "item_pos", "listing_id", f"{_PRICE} AS price_mad")


def extract_card_links(pages: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Return ``item_pos``, ``listing_id`` and ``url`` for each card with an id."""
    return _explode_cards_with_id(pages, keep, _LINK_FIELD).selectExpr(
        *keep, "item_pos", "listing_id", f"{_URL} AS url"
    )


def extract_card_photos(pages: DataFrame) -> DataFrame:
    """Return ``listing_id`` and ``photos`` (the non-empty image URLs) for each card with an id."""
    photos = f"filter(transform(card.images, image -> {string_or_null('image')}), photo -> photo <> '')"
    return _explode_cards_with_id(pages, [], "images: array<variant>").selectExpr(
        "listing_id", f"{photos} AS photos"
    )


def extract_card_attribute_names(pages: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Return ``item_pos`` and ``attributes`` (the distinct attribute keys) for each card with an id."""
    cards = _explode_cards_with_id(
        pages, keep, "params: struct<secondary: array<struct<key: variant>>>"
    )
    names = f"transform(card.params.secondary, entry -> {string_or_null('entry.key')})"
    return cards.selectExpr(
        *keep, "item_pos", f"array_distinct(array_compact({names})) AS attributes"
    )


def extract_card_mileage_texts(pages: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Return ``item_pos``, ``entry_pos`` and ``mileage_text`` for each mileage entry on a card with an id."""
    return (
        _explode_cards_with_id(
            pages,
            keep,
            "params: struct<secondary: array<struct<key: string, fullValue: variant>>>",
        )
        .selectExpr(
            *keep, "item_pos", "posexplode(card.params.secondary) AS (entry_pos, entry)"
        )
        .filter(f"entry.key = '{MILEAGE_ATTRIBUTE}'")
        .selectExpr(
            *keep,
            "item_pos",
            "entry_pos",
            f"{as_text('entry.fullValue')} AS mileage_text",
        )
    )


def normalize_mileage(df: DataFrame, text_column: str = "mileage_text") -> DataFrame:
    """Parse ``text_column`` into ``mileage_km``, keeping the original text for auditing."""
    return df.selectExpr("*", f"{parse_mileage_km(text_column)} AS mileage_km")


def _cards_expr(*fields: str) -> str:
    return payload_field(
        CARDS_PATH,
        f"array<struct<{', '.join(['listId: variant', 'id: variant', *fields])}>>",
    )


def _explode_cards_with_id(
    pages: DataFrame, keep: Sequence[str], *fields: str
) -> DataFrame:
    return explode_search_items(pages, keep, *fields).filter("listing_id <> ''")
