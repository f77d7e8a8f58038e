"""Queries that train, evaluate and apply price models on the stored listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forecourt.jobs import pricing as pricing_jobs
from forecourt.operators.cleaning import clean_listings
from forecourt.plans.trial import create_temp_store
from forecourt.pricing import appraisal, effects, evaluation, samples, titles
from forecourt.pricing.model import train_on_all
from forecourt.sources.schemas import LISTINGS, SEARCH_LISTINGS
from forecourt.sources.tables import read_repartitioned, read_table


def listing_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive model features for each listing without target leakage from its own price."""
    return samples.listing_features(read_table(spark, data_dir, LISTINGS))


def price_factor_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the partial effects of model, year, mileage, fuel, transmission, condition, city and month on price."""
    return effects.estimate_factor_effects(
        clean_listings(read_repartitioned(spark, data_dir, LISTINGS))
    )


def train_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a price model and return its estimates for the held-out listings."""
    return pricing_jobs.train_price_model(
        spark, create_temp_store(spark), data_dir
    ).rows


def tune_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cross-validation errors for four hyperparameter settings and flag the selected one."""
    return pricing_jobs.tune_price_model(spark, create_temp_store(spark), data_dir).rows


def estimate_unpriced_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a fair price for each listing with a missing or placeholder price."""
    return pricing_jobs.estimate_unpriced_listings(
        spark, create_temp_store(spark), data_dir
    ).rows


def estimate_search_only_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a fair price for each search-only listing, inferring brand and model from its title."""
    return pricing_jobs.estimate_search_only_listings(
        spark, create_temp_store(spark), data_dir
    ).rows


def backtest_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the price model on each month's newly collected listings, training on earlier months."""
    return evaluation.backtest(_read_priced_cars(spark, data_dir))


def price_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate an asking-price prediction interval with about 80% coverage for each held-out car."""
    return appraisal.estimate_price_ranges(_read_priced_cars(spark, data_dir))


def find_underpriced_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each asking price with its out-of-fold estimate and flag bargains."""
    return appraisal.find_bargains(_read_priced_cars(spark, data_dir))


def price_factor_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank car attributes by feature importance in the price model."""
    return appraisal.attribute_importance(_read_priced_cars(spark, data_dir))


def explain_price_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each listing's estimated price into per-attribute contributions."""
    training_cars = _read_priced_cars(spark, data_dir)
    cars = clean_listings(read_repartitioned(spark, data_dir, LISTINGS))
    return appraisal.explain_estimates(cars, train_on_all(training_cars), training_cars)


def infer_model_from_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each search listing's brand and model from its title, training on labelled ad titles."""
    return titles.infer_models(
        read_table(spark, data_dir, LISTINGS),
        read_table(spark, data_dir, SEARCH_LISTINGS),
    )


def _read_priced_cars(spark: SparkSession, data_dir: str) -> DataFrame:
    return samples.prepare_priced_cars(read_table(spark, data_dir, LISTINGS))
