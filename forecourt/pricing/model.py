"""Log-linear price model: the log of a car's price is the sum of its attribute effects.

Used-car price effects are multiplicative (a year of age reduces the price by a percentage, not a
fixed amount), so this form fits well and gives exact feature attributions. The weights are stored
in a table with one row per level seen in training, regardless of cardinality.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.literals import json_literal
from forecourt.operators.cleaning import MAX_PRICE, MIN_PRICE
from forecourt.operators.skew import salted_join
from forecourt.pricing.regression import (
    DEFAULT_SETTINGS,
    INTERCEPT,
    FitSpec,
    RidgeSettings,
    fit_ridge,
)
from forecourt.pricing.samples import FOLDS
from forecourt.sources.schemas import Table
from forecourt.sources.store import Store

# Effects are summed as integer multiples of this step, so the result is independent of summation order.
_ROUNDING_STEP = "1e-12"


class Term(NamedTuple):
    """A model term, defined in SQL over a cleaned listing. Each ``level`` has a weight that multiplies ``value``.

    A null level is treated as a separate level, and a null value has no effect. If ``is_list`` is set,
    each car has an array of levels. ``attribute`` is the car attribute that the effect is reported under.
    """

    attribute: str
    level: str = "''"
    value: str = "1"
    is_list: bool = False

    @property
    def level_text(self) -> str:
        return f"coalesce(string({self.level}), '')"


_CAR_MODEL = "brand || '/' || model"
_DECADES = "(year - 2015) / 10"
_CATEGORICAL_COLUMNS = (
    "fuel",
    "transmission",
    "doors",
    "fiscal_power",
    "condition",
    "origin",
    "first_owner",
    "city",
)

CAR_TERMS = {
    INTERCEPT: Term(INTERCEPT),
    "brand": Term("car_model", "brand"),
    "car_model": Term("car_model", _CAR_MODEL),
    "year_unknown": Term("year", value="int(year IS NULL)"),
    "year_slope": Term("year", value=_DECADES),
    "year_curve": Term("year", value=f"pow({_DECADES}, 2)"),
    "year_slope_of_model": Term("year", _CAR_MODEL, _DECADES),
    "mileage_unknown": Term("mileage_km", value="int(mileage_km IS NULL)"),
    "mileage_slope": Term("mileage_km", value="mileage_km / 100000"),
    "mileage_curve": Term("mileage_km", value="log1p(mileage_km / 20000)"),
    **{attribute: Term(attribute, attribute) for attribute in _CATEGORICAL_COLUMNS},
    "equipment": Term("equipment", "equipment", is_list=True),
}
CARD_TERMS = {
    name: term
    for name, term in CAR_TERMS.items()
    if term.attribute
    in (INTERCEPT, "car_model", "year", "mileage_km", "fuel", "transmission", "city")
}
TERMS = {
    **CAR_TERMS,
    "seller_type": Term("seller_type", "seller_type"),
    "market_trend": Term(
        "listed_at", value="1970 + unix_seconds(listed_at) / (365.25D * 86400) - 2025"
    ),
}


@dataclass(frozen=True)
class PriceModel:
    """One or more fits of the same terms. ``weights`` has columns ``(term, level, weights)``, with one weight per fit."""

    terms: Mapping[str, Term]
    weights: DataFrame

    @property
    def attributes(self) -> list[str]:
        return list(
            dict.fromkeys(
                term.attribute for name, term in self.terms.items() if name != INTERCEPT
            )
        )

    def estimate(
        self,
        cars: DataFrame,
        keep: Sequence[str] = ("listing_id", "price_mad"),
        fit: str = "0",
    ) -> DataFrame:
        """Return the ``keep`` columns and ``estimate_mad``, clamped to the plausible price range.

        The ``keep`` columns must uniquely identify each car. ``fit`` is a SQL expression over them
        that gives the index of the fit to use for that car.
        """
        price = clamped_price_from_log(f"sum(effect) * {_ROUNDING_STEP}")
        return (
            self._effects(cars, keep, fit)
            .groupBy(*keep)
            .agg(F.expr(f"{price} AS estimate_mad"))
        )

    def log_effects(self, cars: DataFrame) -> DataFrame:
        """Return the intercept and each attribute's contribution to the log price, per ``listing_id``."""

        def sum_effects(attribute: str):
            in_attribute = F.col("term").isin(
                [
                    name
                    for name, term in self.terms.items()
                    if term.attribute == attribute
                ]
            )
            return (
                F.sum(F.when(in_attribute, F.col("effect")).otherwise(0))
                * F.expr(_ROUNDING_STEP)
            ).alias(attribute)

        return (
            self._effects(cars, ["listing_id"])
            .groupBy("listing_id")
            .agg(*map(sum_effects, [INTERCEPT, *self.attributes]))
        )

    def only(self, fit: int) -> PriceModel:
        return PriceModel(
            self.terms,
            self.weights.withColumn("weights", F.slice("weights", fit + 1, 1)),
        )

    def save(self, store: Store, name: str) -> None:
        """Atomically save the weights together with the term definitions that generate their features."""
        terms = {term_name: term._asdict() for term_name, term in self.terms.items()}
        store.replace(weights_table(name), self.weights, note=terms)

    @classmethod
    def load(cls, store: Store, name: str) -> PriceModel:
        if (terms := store.manifest(weights_table(name)).note) is None:
            raise FileNotFoundError(f"no model named {name} in {store.root}")
        return cls(
            {term_name: Term(**term) for term_name, term in terms.items()},
            store.read(weights_table(name)),
        )

    def _effects(
        self, cars: DataFrame, keep: Sequence[str], fit: str = "0"
    ) -> DataFrame:
        """Return one row per car and feature level. Levels not seen in training have zero effect."""
        levels = cars.selectExpr(*keep, f"inline({features(self.terms)})")
        weighted = salted_join(levels, self.weights, ["term", "level"], keep[:1])
        return weighted.selectExpr(
            *keep,
            "term",
            f"coalesce(bigint(weights[{fit}] * value / {_ROUNDING_STEP}), 0) AS effect",
        )


def weights_table(name: str) -> Table:
    return Table(
        name, ("term", "level"), "term string, level string, weights array<double>"
    )


def train(
    cars: DataFrame, fits: Sequence[FitSpec], terms: Mapping[str, Term] = TERMS
) -> PriceModel:
    """Train all fits on ``cars``, which must be priced and materialized. Each fit depends only on rows in its folds."""
    design = cars.selectExpr(
        "fold", "ln(price_mad) AS target", f"{features(terms)} AS features"
    )
    return PriceModel(terms, fit_ridge(design, fits).drop("n_rows"))


def train_on_all(
    cars: DataFrame,
    settings: RidgeSettings = DEFAULT_SETTINGS,
    terms: Mapping[str, Term] = TERMS,
) -> PriceModel:
    return train(cars, [FitSpec(FOLDS, settings)], terms)


def fits_using_fold(fits: Sequence[FitSpec]) -> str:
    """Return a SQL expression for the indices of the fits that train on a row's ``fold``."""
    n_folds = max((fold + 1 for fit in fits for fold in fit.folds), default=0)
    fits_by_fold = [
        [index for index, fit in enumerate(fits) if fold in fit.folds]
        for fold in range(n_folds)
    ]
    return f"get({json_literal(fits_by_fold, 'array<array<int>>')}, fold)"


def clamped_price_from_log(log_price: str) -> str:
    """Return a SQL expression that converts a log price to a price, clamped to the plausible range.

    Rounding to the centime hides floating-point differences caused by summation order.
    """
    clamped = f"least(greatest({log_price}, {math.log(MIN_PRICE)!r}D), {math.log(MAX_PRICE)!r}D)"
    return f"rint(100 * exp({clamped})) / 100"


def features(terms: Mapping[str, Term]) -> str:
    """Return a SQL expression for a cleaned listing's array of ``(term, level, value)`` structs."""

    def build_struct(name: str, level: str) -> str:
        return f"struct('{name}' AS term, {level} AS level, double({terms[name].value}) AS value)"

    scalars = ", ".join(
        build_struct(name, term.level_text)
        for name, term in terms.items()
        if not term.is_list
    )
    arrays = [
        f"transform({term.level}, level -> {build_struct(name, 'level')})"
        for name, term in terms.items()
        if term.is_list
    ]
    return f"concat({', '.join([f'array({scalars})', *arrays])})"
