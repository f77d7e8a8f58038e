"""Price model applications: estimates, prediction intervals, bargain detection and feature attribution."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.literals import json_literal
from forecourt.operators.cleaning import (
    IS_PLAUSIBLE_PRICE,
    clean_listings,
    clean_search_listings,
)
from forecourt.operators.market import PEER_KEY
from forecourt.operators.quantiles import exact_quantiles
from forecourt.operators.skew import salted_join
from forecourt.pricing.model import (
    CAR_TERMS,
    CARD_TERMS,
    PriceModel,
    clamped_price_from_log,
    train,
    train_on_all,
)
from forecourt.pricing.regression import INTERCEPT, FitSpec
from forecourt.pricing.samples import (
    FOLDS,
    HELD_OUT_FOLD,
    TRAINING_FOLDS,
    prepare_priced_cars,
)
from forecourt.pricing.titles import learn_votes, predict_models
from forecourt.sources.scratch import materialize

BARGAIN_RATIO = 0.8


def estimate_unpriced(
    listings: DataFrame, cars: DataFrame, model: PriceModel
) -> DataFrame:
    """Estimate prices for raw listings with a missing or implausible price, and count their peers in ``cars``."""
    reason_expr = "IF(price_mad IS NULL, 'no_price', 'implausible') AS reason"
    unpriced = clean_listings(
        listings.filter(f"price_mad IS NULL OR NOT {IS_PLAUSIBLE_PRICE}"),
        keep=[reason_expr],
    )
    estimates = materialize(
        model.estimate(unpriced, ["listing_id", *PEER_KEY, "reason"])
    )
    return salted_join(
        estimates, cars.groupBy(PEER_KEY).count(), PEER_KEY, ["listing_id"]
    ).selectExpr(
        "listing_id", "reason", "coalesce(count, 0) AS n_peers", "estimate_mad"
    )


def estimate_search_only(listings: DataFrame, search_listings: DataFrame) -> DataFrame:
    """Return ``(listing_id, price_mad, estimate_mad)`` for search listings with no row in ``listings``.

    Cards have no brand or model, so both are inferred from the title. The title classifier and the
    price model are trained only on ``listings``, using only attributes that are also available on cards.
    """
    labelled_listings = clean_listings(
        listings.filter("title <> ''"), keep=["title"]
    ).dropna(subset=["brand", "model"])
    cards = materialize(
        clean_search_listings(
            search_listings.join(listings, "listing_id", "left_anti"), keep=["title"]
        )
    )
    enriched_cards = materialize(
        cards.join(
            predict_models(cards, materialize(learn_votes(labelled_listings))),
            "listing_id",
        )
    )
    return train_on_all(prepare_priced_cars(listings), terms=CARD_TERMS).estimate(
        enriched_cards
    )


def find_bargains(cars: DataFrame, bargain_ratio: float = BARGAIN_RATIO) -> DataFrame:
    """Flag cars whose asking price is at most ``bargain_ratio`` times their out-of-fold estimate."""
    model = train(cars, [FitSpec(FOLDS - {fold}) for fold in sorted(FOLDS)])
    return (
        model.estimate(cars, ["listing_id", "price_mad", "fold"], fit="fold")
        .selectExpr(
            "listing_id",
            "price_mad",
            "estimate_mad",
            "price_mad / estimate_mad AS price_ratio",
        )
        .selectExpr("*", f"price_ratio <= {bargain_ratio!r}D AS is_bargain")
    )


def estimate_price_ranges(cars: DataFrame, coverage: float = 0.8) -> DataFrame:
    """Estimate an asking-price prediction interval with the target ``coverage`` for each held-out car.

    The bounds are the estimate multiplied by quantiles of the out-of-fold price / estimate ratio in
    the training folds. Cars with an unknown model or year are calibrated separately, as they need
    wider intervals.
    """
    # Fit n excludes fold n, so the fit for the held-out fold uses all training folds.
    model = train(cars, [FitSpec(TRAINING_FOLDS - {fold}) for fold in sorted(FOLDS)])
    cars = cars.selectExpr("*", "int(model IS NULL OR year IS NULL) AS is_vague")
    estimates = materialize(
        model.estimate(
            cars, ["listing_id", "price_mad", "fold", "is_vague"], fit="fold"
        )
    )
    ratios = estimates.filter(f"fold <> {HELD_OUT_FOLD}").selectExpr(
        "is_vague", "price_mad / estimate_mad AS ratio"
    )
    probabilities = {"low": (1 - coverage) / 2, "mid": 0.5, "high": (1 + coverage) / 2}
    quantiles_by_group = {
        row.is_vague: row
        for row in exact_quantiles(
            ratios, ["is_vague"], "ratio", probabilities
        ).collect()
    }
    ratio_quantiles = [
        quantiles_by_group.get(is_vague)
        or quantiles_by_group.get(1 - is_vague)
        or dict.fromkeys(probabilities, 1.0)
        for is_vague in (0, 1)
    ]
    multipliers = {
        name: json_literal(
            [quantiles[name] for quantiles in ratio_quantiles], "array<double>"
        )
        for name in probabilities
    }
    bound_exprs = (
        f"estimate_mad * {multiplier}[is_vague] AS {name}_mad"
        for name, multiplier in multipliers.items()
    )
    return estimates.filter(f"fold = {HELD_OUT_FOLD}").selectExpr(
        "listing_id", "price_mad", *bound_exprs
    )


def attribute_importance(cars: DataFrame) -> DataFrame:
    """Rank car attributes by their share of the variation in the model's estimates.

    Importance is the normalized variance of an attribute's effect. In an additive model this is
    proportional to permutation importance: the increase in squared error from permuting the attribute.
    """
    model = train_on_all(cars, terms=CAR_TERMS)
    # The epsilon gives all attributes equal importance when every variance is zero.
    variance_exprs = (
        f"coalesce(var_pop({attribute}), 0) + 1e-18" for attribute in model.attributes
    )
    names_literal = json_literal(model.attributes, "array<string>")
    return (
        model.log_effects(cars)
        .selectExpr(f"array({', '.join(variance_exprs)}) AS variances")
        .selectExpr("posexplode_outer(variances) AS (place, variance)")
        .selectExpr(
            f"{names_literal}[place] AS attribute",
            "variance / sum(variance) OVER () AS importance",
        )
        .selectExpr(
            "*", "row_number() OVER (ORDER BY importance DESC, attribute) AS position"
        )
    )


def explain_estimates(
    cars: DataFrame, model: PriceModel, reference_cars: DataFrame
) -> DataFrame:
    """Return one row per car and attribute with its contribution to the estimate, relative to a baseline.

    ``typical_mad`` is the baseline: the estimate at the mean effects over ``reference_cars``.
    ``price_factor`` is the attribute's multiplicative effect, and ``contribution_mad`` is its share
    of the difference in dirhams. ``typical_mad`` plus a car's contributions equals its ``estimate_mad``.
    """
    mean_effects = [
        mean or 0.0
        for mean in model.log_effects(reference_cars)
        .groupBy()
        .avg(*model.attributes)
        .first()
    ]
    baseline_expr = f"{INTERCEPT} + {sum(mean_effects)!r}D"
    centered_effects_sql = ", ".join(
        f"{attribute} - {mean!r}D"
        for attribute, mean in zip(model.attributes, mean_effects)
    )
    # Average slope between the baseline and the estimate, in dirhams per unit of log price.
    slope_expr = "IF(abs(total_shift) < 1e-9, typical_mad, (estimate_mad - typical_mad) / total_shift)"
    return (
        model.log_effects(cars)
        .selectExpr("listing_id", INTERCEPT, f"array({centered_effects_sql}) AS shifts")
        .selectExpr(
            "*", "aggregate(shifts, 0D, (total, shift) -> total + shift) AS total_shift"
        )
        .withColumns(
            {
                "typical_mad": F.expr(clamped_price_from_log(baseline_expr)),
                "estimate_mad": F.expr(
                    clamped_price_from_log(f"{baseline_expr} + total_shift")
                ),
            }
        )
        .selectExpr("*", "posexplode_outer(shifts) AS (place, shift)")
        .selectExpr(
            "listing_id",
            f"{json_literal(model.attributes, 'array<string>')}[place] AS attribute",
            "exp(shift) AS price_factor",
            f"shift * {slope_expr} AS contribution_mad",
            "typical_mad",
            "estimate_mad",
        )
    )
