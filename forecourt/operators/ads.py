"""Parse ad detail pages into listings.

An ad page contains a map of *entities* linked by ``{"__ref": key}`` references. References are
local to their page, so they are resolved within the row and the whole extraction runs in one
stage without a shuffle. The seller's name and phone fields are never extracted.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from forecourt.functions.lists import find_first_by_name, photo_count, quality_tags
from forecourt.functions.text import redact_phone_numbers
from forecourt.functions.times import timestamp_literal
from forecourt.functions.variants import (
    as_boolean,
    as_integer,
    as_text,
    field,
    first_truthy,
    is_present,
    is_truthy,
    member_count,
    string_or_null,
    text_as_double,
)
from forecourt.operators.cards import MILEAGE_ATTRIBUTE
from forecourt.operators.payloads import (
    ENTITIES_PATH,
    may_contain,
    payload_field,
    with_payload,
)
from forecourt.sources.schemas import LISTINGS

# The entity that lists a page's queries, and the name of the query that returns the ad.
ROOT_ENTITY = "ROOT_QUERY"
AD_QUERY = "getPublishedAd"

# Listing column -> source attribute id.
AD_ATTRIBUTES = {
    "brand": "brand",
    "model": "model",
    "year": "regdate",
    "fuel": "fuel",
    "transmission": "bv",
    "doors": "doors",
    "fiscal_power": "pfiscale",
    "condition": "auto_condition",
    "origin": "v_origin",
    "first_owner": "first_owner",
}


def select_published_ads(pages: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Return the ``keep`` columns, ``entities``, ``query_key``, ``ad`` and ``listing_id`` for each page.

    The ad is the result of the page's first ad query; later queries are suggestions and are
    ignored. ``ad`` and ``listing_id`` are null for a page without an ad, and ``listing_id`` is ``''``
    for an ad without an id.
    """

    def filter_ad_queries(names: str) -> str:
        return f"filter({names}, name -> contains(name, '{AD_QUERY}'))"

    # Variants sort their keys, so pages with several ad queries are re-parsed to recover the source order.
    ordered_names = (
        f"json_object_keys(get_json_object(script, '$.{ENTITIES_PATH}.{ROOT_ENTITY}'))"
    )
    candidates = filter_ad_queries("map_keys(queries)")
    query_key = f"get(IF(array_size({candidates}) > 1, {filter_ad_queries(ordered_names)}, {candidates}), 0)"
    queries = payload_field(
        f"{ENTITIES_PATH}.{ROOT_ENTITY}", "map<string, struct<ad: variant>>"
    )
    entities = payload_field(ENTITIES_PATH, "map<string, variant>")
    listing_id = first_truthy(field("ad", "listId"), field("ad", "adId"))
    return (
        with_payload(
            pages.selectExpr(*keep, f"IF({may_contain(AD_QUERY)}, html, NULL) AS html")
        )
        .selectExpr("*", f"{queries} AS queries")
        .selectExpr("*", f"{query_key} AS query_key")
        .selectExpr(
            "*",
            f"{entities} AS entities",
            "try_element_at(queries, query_key).ad AS node",
        )
        .selectExpr("*", f"{resolve_ref('node')} AS found")
        .selectExpr(
            *keep,
            "entities",
            "query_key",
            f"IF({member_count('found')} > 0, found, NULL) AS ad",
        )
        .selectExpr("*", f"IF(ad IS NULL, NULL, {listing_id}) AS listing_id")
    )


def classify_parse_outcomes(pages: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Return each page's ``query_key``, ``listing_id`` and ``outcome`` (rejected, no_id or identified)."""
    outcome = "CASE WHEN listing_id IS NULL THEN 'rejected' WHEN listing_id = '' THEN 'no_id' ELSE 'identified' END"
    return select_published_ads(pages, keep).selectExpr(
        *keep, "query_key", "listing_id", f"{outcome} AS outcome"
    )


def published_ads(pages: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Return the ``keep`` columns, ``entities``, ``ad`` and ``listing_id`` for pages that contain an ad."""
    # Use a generator because a filter would be pushed down and parse every page again.
    inline_ad = "inline(IF(ad IS NULL, NULL, array(struct(entities, ad, listing_id))))"
    return select_published_ads(pages, keep).selectExpr(*keep, inline_ad)


def resolve_ref(node: str) -> str:
    """Build SQL that resolves a reference to its entity, non-recursively. Other nodes are returned unchanged."""
    ref = field(node, "__ref")
    return f"IF({ref} IS NULL, {node}, try_element_at(entities, {string_or_null(ref)}))"


def resolve_locations(ads: DataFrame) -> DataFrame:
    """Add ``city`` and ``area``, plus ``city_via`` and ``area_via`` to record how each was resolved."""
    columns = []
    for level in ("city", "area"):
        node = field("ad", f"location.{level}")
        entity = resolve_ref(node)
        resolution = f"""CASE
            WHEN {field(node, "__ref")} IS NOT NULL THEN IF({entity} IS NULL, 'dangling', 'pointer')
            WHEN {member_count(node)} > 0 THEN 'inline'
            ELSE 'absent' END"""
        columns += [
            f"{as_text(field(entity, 'name'))} AS {level}",
            f"{resolution} AS {level}_via",
        ]
    return ads.selectExpr("*", *columns)


def pivot_detail_params(
    ads: DataFrame, mapping: Mapping[str, str] = AD_ATTRIBUTES
) -> DataFrame:
    """Add a text column per ``mapping`` entry, plus ``mileage_raw``, ``mileage_unit`` and ``has_mileage``.

    Uses the last entry for each attribute id, taking its text value and falling back to its numeric value.
    Mileage is left unscaled because the site sends it in either kilometres or thousands of kilometres.
    """
    entries = _attribute_entries(
        "id: string, textValue: variant, numericValue: variant, unit: variant"
    )
    value = f"IF({is_present('entry.textValue')}, entry.textValue, entry.numericValue)"
    values = f"transform(entries, entry -> struct({as_text(value)} AS text, {is_present(value)} AS is_present))"
    mileage = find_first_by_name("readings", "ids", MILEAGE_ATTRIBUTE)
    return (
        ads.selectExpr("*", f"reverse({entries}) AS entries")
        .selectExpr(
            "* EXCEPT (entries)",
            "entries.id AS ids",
            f"{values} AS readings",
            f"{find_first_by_name('entries', 'entries.id', MILEAGE_ATTRIBUTE)}.unit AS unit",
        )
        .selectExpr(
            "* EXCEPT (ids, readings, unit)",
            *(
                f"{find_first_by_name('readings', 'ids', name)}.text AS {column}"
                for column, name in mapping.items()
            ),
            f"{text_as_double(f'{mileage}.text')} AS mileage_raw",
            f"{as_text('unit')} AS mileage_unit",
            f"{mileage}.is_present <=> true AS has_mileage",
        )
    )


def extract_equipment(ads: DataFrame) -> DataFrame:
    """Add ``equipment``: the selected option ids, preserving order and duplicates, or null if there are none."""
    options = field(
        "ad", "params.extra", "array<struct<id: variant, booleanValue: variant>>"
    )
    selected_options = (
        f"filter({options}, option -> {is_truthy('option.booleanValue')})"
    )
    ids = f"transform(ticked, option -> {as_text('option.id')})"
    return ads.selectExpr("*", f"{selected_options} AS ticked").selectExpr(
        "* EXCEPT (ticked)", f"IF(array_size(ticked) > 0, {ids}, NULL) AS equipment"
    )


def count_photos(ads: DataFrame) -> DataFrame:
    """Add ``n_photos``. The count is 1 for an ad with only a default image."""
    photos = photo_count(
        field("ad", "media.images", "array<struct<>>"),
        is_truthy(field("ad", "media.defaultImage")),
    )
    return ads.selectExpr("*", f"bigint({photos}) AS n_photos")


def with_free_text(ads: DataFrame) -> DataFrame:
    """Add the raw ``title`` and ``description``. Phone numbers are not redacted."""
    return ads.selectExpr(
        "*",
        *(
            f"{as_text(field('ad', name))} AS {name}"
            for name in ("title", "description")
        ),
    )


def with_attribute_names(ads: DataFrame) -> DataFrame:
    """Add ``attributes``, the ad's distinct attribute ids."""
    names = f"transform({_attribute_entries('id: variant')}, entry -> {string_or_null('entry.id')})"
    return ads.selectExpr("*", f"array_distinct(array_compact({names})) AS attributes")


def parse_detail_listings(
    pages: DataFrame,
    keep: Sequence[str] = ("path",),
    scraped_at: datetime | None = None,
    with_rejected: bool = False,
) -> DataFrame:
    """Parse each page with an ad into a listing row, with the ``keep`` columns first.

    ``pages`` must have ``html``, ``url`` and ``path``, the fallback for a missing URL. Phone numbers
    are redacted from the description only. If ``with_rejected`` is set, pages without an ad are also
    returned, with a null ``listing_id``, so that a load can report them without parsing twice.
    """
    pages = pages.selectExpr("* EXCEPT (url)", "coalesce(url, path) AS url")
    extract_ads = select_published_ads if with_rejected else published_ads
    ads = (
        extract_ads(pages, [*keep, "url"])
        .transform(with_free_text)
        .transform(pivot_detail_params)
        .transform(extract_equipment)
        .transform(resolve_locations)
        .transform(count_photos)
    )
    price = field("ad", "price.withoutCurrency")
    derived = {
        "scraped_at": timestamp_literal(scraped_at),
        "description": redact_phone_numbers("nullif(description, '')"),
        "price_mad": as_integer(price),
        "price_text": as_text(field("ad", "price.withCurrency")),
        "seller_type": as_text(field("ad", "sellerType")),
        "seller_active_ads": as_integer(field("ad", "seller.numberOfActiveAds")),
        "is_premium": as_boolean(field("ad", "isPremium")),
        "is_urgent": as_boolean(field("ad", "isUrgent")),
        "list_time": as_text(field("ad", "listTime")),
        "parse_errors": quality_tags(
            no_price=f"NOT {is_present(price)}", no_mileage="NOT has_mileage"
        ),
    }
    return ads.selectExpr(
        *keep,
        *(f"{derived.get(column, column)} AS {column}" for column in LISTINGS.columns),
    )


def identified_listings(
    pages: DataFrame, scraped_at: datetime | None = None
) -> DataFrame:
    """Return the listings that have an id and can be stored, with ``fetched_at`` and ``path`` first."""
    return parse_detail_listings(pages, ["fetched_at", "path"], scraped_at).filter(
        "listing_id <> ''"
    )


def _attribute_entries(entry_fields: str) -> str:
    """Build SQL that concatenates the ad's primary and secondary attributes, treating a missing list as empty."""
    lists = (
        field("ad", f"params.{section}", f"array<struct<{entry_fields}>>")
        for section in ("primary", "secondary")
    )
    return f"concat({', '.join(f'coalesce({entries}, array())' for entries in lists)})"
