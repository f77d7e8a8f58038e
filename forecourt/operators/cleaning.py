"""Clean raw listings into typed, normalised car records. Values that fail validation become null."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from forecourt.functions.literals import json_literal, text_literal
from forecourt.functions.text import normalize_whitespace

# Prices outside these bounds are placeholders, rental rates, deposits or typos.
MIN_PRICE = 5_000
MAX_PRICE = 5_000_000
MAX_MILEAGE_KM = 2_000_000
IS_PLAUSIBLE_PRICE = f"price_mad BETWEEN {MIN_PRICE} AND {MAX_PRICE}"

# Seconds per unit that the site uses for an ad's age.
AGE_UNITS = {
    "minute": 60,
    "heure": 3_600,
    "jour": 86_400,
    "mois": 30 * 86_400,
    "an": 365 * 86_400,
}
JUST_POSTED = "à l'instant"

_ISO_INSTANT = r"^(\d{4})-?(\d\d)-?(\d\d)T(\d\d):?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?(Z|[+-]\d\d(?::?\d\d)?)$"

# Columns common to both listing tables. The most recently scraped row takes precedence.
_SHARED_COLUMNS = (
    "title",
    "price_mad",
    "year",
    "fuel",
    "transmission",
    "city",
    "seller_type",
)


def _null_outside_range(value: str, low: int, high: int) -> str:
    return f"IF({value} BETWEEN {low} AND {high}, {value}, NULL)"


def _normalize_label(text: str) -> str:
    return f"nullif(lower({normalize_whitespace(text)}), '')"


def _extract_number(text: str, pattern: str) -> str:
    """Build SQL that extracts the integer captured by ``pattern``, which must match the whole text."""
    return f"try_cast(nullif(regexp_extract({normalize_whitespace(text)}, '^{pattern}$', 1), '') AS int)"


def _parse_iso_timestamp(text: str) -> str:
    """Build SQL that parses only ISO-8601 with a time zone; a plain cast would also accept dates and local times."""
    pattern = text_literal(_ISO_INSTANT)
    text = normalize_whitespace(text)
    canonical = f"replace(regexp_replace({text}, {pattern}, '$1-$2-$3T$4:$5:$6.$7$8'), ':.', ':00.')"
    return f"IF({text} RLIKE {pattern}, try_cast({canonical} AS timestamp_ltz), NULL)"


def _parse_posting_time(date_text: str, scraped_at: str) -> str:
    text = _normalize_label(date_text)
    pattern = f"'^il y a ([0-9]{{1,3}}) ({'|'.join(AGE_UNITS)})s?$'"
    unit = f"try_element_at({json_literal(AGE_UNITS, 'map<string, bigint>')}, regexp_extract({text}, {pattern}, 2))"
    count = f"try_cast(nullif(regexp_extract({text}, {pattern}, 1), '') AS bigint)"
    age_seconds = f"IF({text} = {text_literal(JUST_POSTED)}, 0, {count} * {unit})"
    return f"timestamp_micros(unix_micros({scraped_at}) - {age_seconds} * 1000000)"


_PRICE = _null_outside_range("price_mad", MIN_PRICE, MAX_PRICE)
_YEAR = _null_outside_range(_extract_number("year", "([0-9]{4})"), 1900, 2100)
# Ad pages report mileage in either kilometres or thousands of kilometres, without indicating which.
_KILOMETRES = "round(IF(mileage_raw < 1000, mileage_raw * 1000, mileage_raw))"

# Output column -> SQL cleaning rule.
LISTING_RULES = {
    "price_mad": _PRICE,
    "brand": _normalize_label("brand"),
    "model": _normalize_label("model"),
    "year": _YEAR,
    "mileage_km": f"bigint({_null_outside_range(_KILOMETRES, 0, MAX_MILEAGE_KM)})",
    "fuel": _normalize_label("fuel"),
    "transmission": _normalize_label("transmission"),
    "doors": _extract_number("doors", "([0-9])"),
    "fiscal_power": _extract_number("fiscal_power", "([0-9]{1,2}) [cC][vV]"),
    "condition": _normalize_label("condition"),
    "origin": _normalize_label("origin"),
    "first_owner": f"CASE {_normalize_label('first_owner')} WHEN 'oui' THEN true WHEN 'non' THEN false END",
    "city": _normalize_label("city"),
    "seller_type": _normalize_label("seller_type"),
    "listed_at": _parse_iso_timestamp("list_time"),
    "equipment": "sort_array(array_distinct(array_compact(coalesce(equipment, array()))))",
}
SEARCH_LISTING_RULES = {
    "price_mad": _PRICE,
    "year": _YEAR,
    "mileage_km": _null_outside_range("mileage_km", 0, MAX_MILEAGE_KM),
    "fuel": _normalize_label("fuel"),
    "transmission": _normalize_label("transmission"),
    "city": _normalize_label("city"),
    "posted_at": _parse_posting_time("date_text", "scraped_at"),
}
_RAW_COLUMN_NAMES = {"mileage_km": "mileage_raw", "listed_at": "list_time"}


def clean_listings(listings: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return one cleaned car record per listing, with the raw ``keep`` columns or expressions appended."""
    return _apply_rules(listings, LISTING_RULES, keep)


def clean_search_listings(
    search_listings: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Return one cleaned car record per search listing, deriving ``posted_at`` from the ad's relative age."""
    return _apply_rules(search_listings, SEARCH_LISTING_RULES, keep)


def clean_and_count_failures(
    listings: DataFrame, observation: Observation
) -> DataFrame:
    """Clean listings and record per-column validation failure counts in ``observation`` when an action runs."""
    input_flags = [
        f"{_RAW_COLUMN_NAMES.get(column, column)} IS NOT NULL AS had_{column}"
        for column in LISTING_RULES
    ]
    counts = (
        F.expr(f"count_if(had_{column} AND {column} IS NULL) AS {column}")
        for column in LISTING_RULES
    )
    return (
        clean_listings(listings, input_flags)
        .observe(observation, *counts)
        .select("listing_id", *LISTING_RULES)
    )


def unify_listings(listings: DataFrame, search_listings: DataFrame) -> DataFrame:
    """Merge both tables into one row per listing, preferring the newer row and filling its nulls from the other."""
    joined = listings.alias("detail").join(
        search_listings.alias("card"), "listing_id", "full"
    )
    latest_values = (
        f"""IF(card.scraped_at > detail.scraped_at,
            coalesce(card.{column}, detail.{column}), coalesce(detail.{column}, card.{column})) AS {column}"""
        for column in _SHARED_COLUMNS
    )
    source = """CASE
        WHEN card.scraped_at IS NULL THEN 'detail'
        WHEN detail.scraped_at IS NULL THEN 'search'
        ELSE 'both' END"""
    return joined.selectExpr(
        "listing_id",
        f"{source} AS source",
        *latest_values,
        "brand",
        "model",
        "mileage_km",
        "category_id",
        "greatest(detail.scraped_at, card.scraped_at) AS last_scraped_at",
    )


def _apply_rules(
    df: DataFrame, rules: Mapping[str, str], keep: Sequence[str]
) -> DataFrame:
    return df.selectExpr(
        "listing_id", *(f"{rule} AS {column}" for column, rule in rules.items()), *keep
    )
