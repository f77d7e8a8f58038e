"""Jobs that train the price model on the stored listings and publish it or its estimates."""

from __future__ import annotations

from pyspark.sql import SparkSession

from forecourt.jobs.outcome import JobResult, report_job_result
from forecourt.operators.cleaning import clean_listings
from forecourt.pricing.appraisal import estimate_search_only, estimate_unpriced
from forecourt.pricing.evaluation import cross_validate, held_out_errors
from forecourt.pricing.model import PriceModel, train, train_on_all
from forecourt.pricing.regression import FitSpec
from forecourt.pricing.samples import HELD_OUT_FOLD, TRAINING_FOLDS, prepare_priced_cars
from forecourt.sources.schemas import LISTINGS, SEARCH_LISTINGS, Table
from forecourt.sources.store import Store

PRICE_MODEL = "price_model"
PRICE_ESTIMATES = Table(
    "price_estimates",
    ("listing_id",),
    "listing_id string, reason string, n_peers bigint, estimate_mad double",
)
FAIR_PRICES = Table(
    "fair_prices",
    ("listing_id",),
    "listing_id string, price_mad bigint, estimate_mad double",
)
CARD_ESTIMATES = Table("card_estimates", FAIR_PRICES.key, FAIR_PRICES.schema)


def train_price_model(
    spark: SparkSession, store_dir: str, start_from: str | None = None
) -> JobResult:
    """Train on three folds, save the model, and score the held-out fold with the reloaded model."""
    store = Store(spark, store_dir, start_from)
    cars = prepare_priced_cars(store.read(LISTINGS))
    fit_specs = [FitSpec(TRAINING_FOLDS)]
    train(cars, fit_specs).save(store, PRICE_MODEL)
    model = PriceModel.load(store, PRICE_MODEL)
    estimates = model.estimate(cars.filter(f"fold = {HELD_OUT_FOLD}"))
    return report_job_result(
        "price model trained",
        estimates,
        held_out_errors(cars, model, fit_specs, [HELD_OUT_FOLD]).drop("fit"),
    )


def tune_price_model(
    spark: SparkSession, store_dir: str, start_from: str | None = None
) -> JobResult:
    """Tune hyperparameters by cross-validation, and save the best model trained on all listings."""
    store = Store(spark, store_dir, start_from)
    errors, best_model = cross_validate(prepare_priced_cars(store.read(LISTINGS)))
    best_model.save(store, PRICE_MODEL)
    best_metrics = errors.filter("chosen").selectExpr(
        "max(candidate) AS candidate", "avg(model_error) AS model_error"
    )
    return report_job_result("price model tuned", errors, best_metrics)


def price_listings(
    spark: SparkSession, store_dir: str, start_from: str | None = None
) -> JobResult:
    """Write ``fair_prices`` for all listings, using the latest model saved by training or tuning."""
    store = Store(spark, store_dir, start_from)
    estimates = PriceModel.load(store, PRICE_MODEL).estimate(
        clean_listings(store.read(LISTINGS))
    )
    prices = store.replace(FAIR_PRICES, estimates)
    return report_job_result("listings priced", prices, listings=prices.count())


def estimate_unpriced_listings(
    spark: SparkSession, store_dir: str, start_from: str | None = None
) -> JobResult:
    """Write ``price_estimates`` for listings with a missing or placeholder price."""
    store = Store(spark, store_dir, start_from)
    listings = store.read(LISTINGS)
    cars = prepare_priced_cars(listings)
    estimates = store.replace(
        PRICE_ESTIMATES, estimate_unpriced(listings, cars, train_on_all(cars))
    )
    return report_job_result(
        "unpriced listings estimated", estimates, listings=estimates.count()
    )


def estimate_search_only_listings(
    spark: SparkSession, store_dir: str, start_from: str | None = None
) -> JobResult:
    """Write ``card_estimates`` for the listings that are known only from a search card."""
    store = Store(spark, store_dir, start_from)
    estimates = store.replace(
        CARD_ESTIMATES,
        estimate_search_only(store.read(LISTINGS), store.read(SEARCH_LISTINGS)),
    )
    return report_job_result(
        "search-only listings estimated", estimates, listings=estimates.count()
    )
