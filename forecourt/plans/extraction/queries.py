"""Queries for each stage of parsing pages into rows. Visits logged more than once are deduplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forecourt.jobs.details import parse_details
from forecourt.operators import ads, cards, payloads, privacy
from forecourt.plans.trial import PARSE_TIME, create_temp_store
from forecourt.sources.schemas import DETAIL_PAGES, LISTINGS, PAGE_CACHE, SEARCH_VISITS
from forecourt.sources.tables import read_repartitioned


def extract_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the embedded JSON and page type from each cached page."""
    return payloads.extract_payloads(
        read_repartitioned(spark, data_dir, PAGE_CACHE).drop("saved_at")
    )


def identify_search_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card on the visited search pages with its listing ID."""
    return cards.identify_cards(
        read_repartitioned(spark, data_dir, SEARCH_VISITS), ["visit_seq"]
    ).distinct()


def search_page_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each card that has an ID into a typed listing row with quality tags."""
    return cards.search_listings(
        read_repartitioned(spark, data_dir, SEARCH_VISITS), ["visit_seq"], PARSE_TIME
    ).distinct()


def pivot_search_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the attribute list of each card that has an ID into one column per attribute."""
    return cards.extract_card_attributes(
        read_repartitioned(spark, data_dir, SEARCH_VISITS), ["visit_seq"]
    ).distinct()


def normalize_mileage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card's raw mileage text and its parsed value in whole kilometres."""
    mileage_texts = cards.extract_card_mileage_texts(
        read_repartitioned(spark, data_dir, SEARCH_VISITS), ["visit_seq"]
    )
    return cards.normalize_mileage(mileage_texts.distinct())


def select_published_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each saved page contains an ad, along with the ad's ID."""
    return ads.classify_parse_outcomes(
        read_repartitioned(spark, data_dir, DETAIL_PAGES), ["path"]
    )


def detail_page_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each saved ad page into a typed listing row with a redacted description and quality tags."""
    return parse_details(spark, data_dir, create_temp_store(spark), PARSE_TIME).rows


def pivot_ad_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each ad's attribute lists into one column per attribute."""
    attributes = {*ads.AD_ATTRIBUTES, "mileage_raw", "mileage_unit"}
    pivoted = ads.pivot_detail_params(_read_ads(spark, data_dir))
    return pivoted.select(
        "path", *(column for column in LISTINGS.columns if column in attributes)
    )


def resolve_ad_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each ad's city and area, reporting whether each was inline, referenced, dangling or absent."""
    return ads.resolve_locations(_read_ads(spark, data_dir)).select(
        "path", "city", "city_via", "area", "area_via"
    )


def extract_equipment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the equipment options selected in each ad."""
    return ads.extract_equipment(_read_ads(spark, data_dir)).select("path", "equipment")


def count_photos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the photos in each ad."""
    return ads.count_photos(_read_ads(spark, data_dir)).select("path", "n_photos")


def redact_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redact phone numbers from each ad's title and description."""
    texts = ads.with_free_text(_read_ads(spark, data_dir)).select(
        "path", "title", "description"
    )
    return privacy.redact_phones(texts, ["title", "description"])


def _read_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    return ads.published_ads(
        read_repartitioned(spark, data_dir, DETAIL_PAGES), ["path"]
    )
