"""Training data and fold assignment for the price models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.times import utc_date
from forecourt.operators.cleaning import IS_PLAUSIBLE_PRICE, clean_listings
from forecourt.operators.skew import salted_join
from forecourt.sources.scratch import materialize
from forecourt.sources.sizes import spread

FOLDS = frozenset(range(4))
HELD_OUT_FOLD = 0
TRAINING_FOLDS = FOLDS - {HELD_OUT_FOLD}

# A listing's fold depends only on its ID, so it stays stable as the table grows.
FOLD = f"int(conv(left(sha2(listing_id, 256), 1), 16, 10)) % {len(FOLDS)}"


def prepare_priced_cars(listings: DataFrame) -> DataFrame:
    """Return cleaned listings with a plausible price, plus ``fold`` and ``scraped_at``, materialized for training."""
    priced = spread(listings.filter(IS_PLAUSIBLE_PRICE), "listing_id")
    return materialize(clean_listings(priced, keep=[f"{FOLD} AS fold", "scraped_at"]))


def listing_features(listings: DataFrame) -> DataFrame:
    """Derive features: age, annual mileage, equipment count and the mean log price of the car's model.

    The mean is computed out of fold to prevent target leakage from the listing's own fold.
    """
    age = f"IF(year IS NULL, NULL, greatest(year({utc_date('scraped_at')}) - year, 0))"
    cars = materialize(
        clean_listings(listings, keep=["scraped_at"]).selectExpr(
            "brand",
            "model",
            "listing_id",
            f"{FOLD} AS fold",
            f"{age} AS age_years",
            f"mileage_km / ({age} + 1) AS km_per_year",
            "size(equipment) AS n_options",
            "ln(price_mad) AS log_price",
        )
    )
    fold_totals = (
        cars.dropna(subset=["brand", "model", "log_price"])
        .groupBy("brand", "model", "fold")
        .agg(F.expr("count(*) AS n"), F.expr("sum(log_price) AS total"))
    )
    other_folds = f"explode(array_remove(sequence(0, {max(FOLDS)}), fold)) AS fold"
    peer_stats = (
        fold_totals.selectExpr("brand", "model", other_folds, "n", "total")
        .groupBy("brand", "model", "fold")
        .agg(
            F.expr("sum(n) AS n_peers"), F.expr("sum(total) / sum(n) AS peer_log_price")
        )
    )
    return salted_join(
        cars, peer_stats, ["brand", "model", "fold"], ["listing_id"]
    ).selectExpr(
        *cars.drop("brand", "model").columns,
        "coalesce(n_peers, 0) AS n_peers",
        "peer_log_price",
    )
