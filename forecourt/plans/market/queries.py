"""Cleaned records and market statistics derived from the stored listing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forecourt.jobs import tables
from forecourt.operators import cleaning, comparables, market, sketches
from forecourt.plans.trial import create_temp_store
from forecourt.sources.schemas import LISTINGS, SEARCH_LISTINGS
from forecourt.sources.tables import read_repartitioned, read_table


def clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listings as typed, normalized car records."""
    return tables.clean_listings(spark, create_temp_store(spark), data_dir).rows


def clean_search_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the search listings as typed records with a posting timestamp."""
    return tables.clean_search_listings(spark, create_temp_store(spark), data_dir).rows


def unified_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge both listing tables into one row per listing with the latest known values."""
    return tables.unify_listings(spark, create_temp_store(spark), data_dir).rows


def market_price_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute asking-price quartiles by brand, model and year, with subtotals."""
    return market.summarize_prices(_read_clean_listings(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate asking-price percentiles by model year and fuel type."""
    return sketches.approx_price_percentiles(
        read_table(spark, data_dir, SEARCH_LISTINGS), ["year", "fuel"]
    )


def city_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize supply, dealer share, paid promotion and asking price by city."""
    return market.city_supply(read_table(spark, data_dir, SEARCH_LISTINGS))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each asking price is an outlier for that type of car."""
    return market.flag_price_outliers(_read_clean_listings(spark, data_dir))


def comparable_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five most similar priced listings for each car."""
    return comparables.find_comparable_listings(_read_clean_listings(spark, data_dir))


def equipment_price_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each equipment option's price premium over comparable cars without it."""
    return market.equipment_premium(_read_clean_listings(spark, data_dir))


def depreciation_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the annual value retention rate of each car model."""
    return market.depreciation_rates(_read_clean_listings(spark, data_dir))


def _read_clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_listings(read_repartitioned(spark, data_dir, LISTINGS))
