"""Estimate each factor's effect on price, controlling for the other factors.

Fits a ridge regression of log price on eight categorical factors. The normal equations are built
from level co-occurrence counts, so their size scales with the number of levels rather than rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.times import utc_date
from forecourt.pricing.model import Term, features
from forecourt.pricing.regression import FitSpec, RidgeSettings, fit_ridge
from forecourt.sources.scratch import materialize

MILEAGE_BAND_KM = 50_000

# Factor name -> SQL expression for its level in a cleaned listing. Month effects form a like-for-like price index.
FACTORS = {
    "model": "brand || '/' || model",
    "year": "year",
    "mileage": f"mileage_km div {MILEAGE_BAND_KM}",
    "fuel": "fuel",
    "transmission": "transmission",
    "condition": "condition",
    "city": "city",
    "month": f"left(string({utc_date('listed_at')}), 7)",
}


def estimate_factor_effects(cars: DataFrame) -> DataFrame:
    """Return ``n_listings`` and ``price_factor`` (relative to the factor's average) for each factor level."""
    level_exprs = (
        f"{level_expr} AS {factor}" for factor, level_expr in FACTORS.items()
    )
    priced_cars = materialize(
        cars.filter("price_mad IS NOT NULL").selectExpr(
            *level_exprs, "ln(price_mad) AS log_price"
        )
    )
    (mean_log_price,) = priced_cars.selectExpr("coalesce(avg(log_price), 0)").first()
    terms = {factor: Term(factor, factor) for factor in FACTORS}
    design_matrix = priced_cars.selectExpr(
        "0 AS fold",
        f"log_price - {mean_log_price!r}D AS target",
        f"{features(terms)} AS features",
    )
    effects = fit_ridge(
        design_matrix, [FitSpec(frozenset({0}), RidgeSettings(penalty=1))], scans=1
    ).selectExpr(
        "term AS factor", "level", "n_rows AS n_listings", "weights[0] AS effect"
    )
    mean_effects = effects.groupBy("factor").agg(
        F.expr("sum(effect * n_listings) / sum(n_listings) AS average")
    )
    return effects.join(
        F.broadcast(mean_effects), "factor"
    ).selectExpr(  # Safe to broadcast: one row per factor
        "factor", "level", "n_listings", "exp(effect - average) AS price_factor"
    )
