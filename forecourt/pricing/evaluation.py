"""Out-of-sample evaluation of the price model.

The *error* metric is the exact median absolute relative error, |estimate / price - 1|. The
*baseline* always predicts the median training price. ``cars`` is the output of
:func:`forecourt.pricing.samples.prepare_priced_cars`.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.literals import json_literal
from forecourt.functions.times import utc_month
from forecourt.operators.quantiles import exact_quantiles
from forecourt.pricing.model import PriceModel, fits_using_fold, train
from forecourt.pricing.regression import FitSpec, RidgeSettings
from forecourt.pricing.samples import FOLDS
from forecourt.sources.scratch import materialize

CANDIDATES = (
    RidgeSettings(penalty=0.03),
    RidgeSettings(penalty=0.3),
    RidgeSettings(penalty=3.0),
    RidgeSettings(penalty=0.3, outlier_scale=math.inf),
)


def held_out_errors(
    cars: DataFrame,
    model: PriceModel,
    fits: Sequence[FitSpec],
    test_folds: Sequence[int],
) -> DataFrame:
    """Evaluate each fit on its test fold.

    Returns ``fit``, ``n_train``, ``n_test``, ``baseline_error`` and ``model_error``. Fits with an
    empty test fold are omitted.
    """
    price_counts = cars.groupBy("fold", "price_mad").count()
    training_prices = price_counts.selectExpr(
        "*", f"explode({fits_using_fold(fits)}) AS fit"
    )
    medians = exact_quantiles(
        training_prices, ["fit"], "price_mad", {"median": 0.5}, weight="count"
    )
    baselines_by_fit = {row.fit: row.asDict() for row in medians.collect()}
    baselines = [baselines_by_fit.get(fit_index) for fit_index in range(len(fits))]
    baseline_expr = f"{json_literal(baselines, 'array<struct<n_values: bigint, median: double>>')}[fit]"

    test_fits_expr = fits_using_fold(
        [FitSpec(frozenset({fold})) for fold in test_folds]
    )
    test_cars = cars.selectExpr("*", f"explode({test_fits_expr}) AS fit")
    errors = model.estimate(
        test_cars, ["listing_id", "price_mad", "fit"], "fit"
    ).selectExpr(
        "fit",
        f"""stack(2,
            true, abs(estimate_mad / price_mad - 1),
            false, abs({baseline_expr}.median / price_mad - 1)) AS (of_model, error)""",
    )
    return (
        exact_quantiles(errors, ["fit", "of_model"], "error", {"median": 0.5})
        .groupBy("fit")
        .agg(
            F.expr(f"coalesce({baseline_expr}.n_values, 0) AS n_train"),
            F.expr("max(n_values) AS n_test"),
            F.expr("max(median) FILTER (WHERE NOT of_model) AS baseline_error"),
            F.expr("max(median) FILTER (WHERE of_model) AS model_error"),
        )
    )


def cross_validate(
    cars: DataFrame, candidates: Sequence[RidgeSettings] = CANDIDATES
) -> tuple[DataFrame, PriceModel]:
    """Return per-fold errors for each candidate, and the best candidate trained on all folds."""
    cv_fits = [
        FitSpec(FOLDS - {fold}, settings)
        for settings in candidates
        for fold in sorted(FOLDS)
    ]
    # Train the final fits in the same scans as the CV fits; this is cheaper than refitting the best candidate.
    model = train(
        cars, [*cv_fits, *(FitSpec(FOLDS, settings) for settings in candidates)]
    )
    labels = [
        f"penalty={settings.penalty:g}, outlier_scale={settings.outlier_scale:g}"
        for settings in candidates
    ]
    errors = materialize(
        held_out_errors(
            cars, model, cv_fits, sorted(FOLDS) * len(candidates)
        ).selectExpr(
            f"int(fit div {len(FOLDS)} + 1) AS candidate",
            f"fit % {len(FOLDS)} AS fold",
            f"{json_literal(labels, 'array<string>')}[fit div {len(FOLDS)}] AS settings",
            "* EXCEPT (fit)",
        )
    )
    mean_errors = errors.groupBy("candidate").agg(F.expr("avg(model_error) AS error"))
    best_candidate = mean_errors.selectExpr(
        "coalesce(min_by(candidate, struct(error, candidate)), 1)"
    ).first()[0]
    return errors.selectExpr(
        "*", f"candidate = {best_candidate} AS chosen"
    ), model.only(len(cv_fits) + best_candidate - 1)


def backtest(cars: DataFrame) -> DataFrame:
    """Run an expanding-window backtest: test on each scrape month after the first, training on earlier months."""
    month_expr = f"string({utc_month('scraped_at')})"
    months = cars.selectExpr(f"sort_array(collect_set({month_expr}))").first()[0]
    months_literal = json_literal(months, "array<string>")
    cars_by_month = cars.withColumn(
        "fold", F.expr(f"int(array_position({months_literal}, {month_expr})) - 1")
    )
    test_folds = range(1, max(len(months), 2))
    fits = [FitSpec(frozenset(range(fold))) for fold in test_folds]
    errors = held_out_errors(
        cars_by_month, train(cars_by_month, fits), fits, test_folds
    )
    return errors.selectExpr(
        f"date(get({months_literal}, fit + 1)) AS month", "* EXCEPT (fit)"
    )
