"""Test price models against closed-form solutions, on held-out listings, and for data leakage."""

import random
import string

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from forecourt.jobs import pricing as jobs
from forecourt.operators.cleaning import clean_listings
from forecourt.pricing import appraisal, effects, evaluation, regression, solver, titles
from forecourt.pricing.model import PriceModel, train, train_on_all
from forecourt.pricing.regression import INTERCEPT, FitSpec, RidgeSettings, fit_ridge
from forecourt.pricing.samples import TRAINING_FOLDS, prepare_priced_cars
from forecourt.sources.schemas import LISTINGS, SEARCH_LISTINGS
from forecourt.sources.store import Store
from forecourt.sources.tables import read_table
from tests.support import create_df, listing, tuples

PEER_GROUP_COLUMNS = ["brand", "model", "year"]


@pytest.fixture(scope="module")
def listings(spark, data_dir):
    return read_table(spark, data_dir, LISTINGS)


@pytest.fixture(scope="module")
def cars(listings):
    return prepare_priced_cars(listings)


@pytest.fixture(scope="module")
def model(cars):
    return train_on_all(cars)


def table(df):
    return df.toArrow().to_pandas()


def error(estimates, prices):
    return np.median(np.abs(estimates / prices - 1))


@pytest.mark.parametrize("max_sent", [regression.MAX_SENT_WEIGHTS, 10])
def test_ridge_fits_match_closed_form_solutions(spark, monkeypatch, max_sent):
    monkeypatch.setattr(regression, "MAX_SENT_WEIGHTS", max_sent)
    rng = np.random.default_rng(4)
    values = np.c_[
        np.ones(300), rng.normal(size=(300, 4)) * (rng.random((300, 4)) < 0.6)
    ]
    targets = values @ [3, 1, -2, 0, 0.5] + rng.standard_cauchy(300) / 10
    folds = rng.integers(3, size=300)
    values[folds == 2, 3] = 0
    terms = [INTERCEPT, "x1", "x2", "x3", "x4"]
    rows = [
        (
            int(fold),
            target,
            [
                (terms[idx], "", row[idx])
                for idx in rng.permutation(np.flatnonzero(row))
            ],
        )
        for fold, target, row in zip(folds, targets, values)
    ]
    features_type = "array<struct<term: string, level: string, value: double>>"
    design_df = create_df(
        spark, f"fold int, target double, features {features_type}", rows
    )
    fits = [
        FitSpec(frozenset({0, 1}), RidgeSettings(2.0, np.inf)),
        FitSpec(frozenset({2}), RidgeSettings(0.1, 0.5)),
        FitSpec(frozenset({9})),
    ]

    expected = np.zeros((len(fits), len(terms)))
    for weights, fit in zip(expected, fits[:2]):
        x = values[np.isin(folds, list(fit.folds))]
        y = targets[np.isin(folds, list(fit.folds))]
        sample_weights = np.ones(len(y))
        for _ in range(2):
            penalty = np.diag([0] + [fit.settings.penalty] * (x.shape[1] - 1))
            weights[:] = np.linalg.solve(
                (x.T * sample_weights) @ x + penalty, (x.T * sample_weights) @ y
            )
            sample_weights = 1 / (
                1 + ((x @ weights - y) / fit.settings.outlier_scale) ** 2
            )
    actual = [
        weights
        for _, weights in tuples(fit_ridge(design_df, fits, scans=2), "term", "weights")
    ]
    assert np.array(actual).T == pytest.approx(expected)


def test_training_raises_when_model_exceeds_weight_limit(cars, monkeypatch):
    monkeypatch.setattr(regression, "MAX_SENT_WEIGHTS", 10)
    with pytest.raises(regression.TooManyLevelsError):
        train_on_all(cars)


def test_solver_raises_when_not_converged_within_max_steps(spark, monkeypatch):
    monkeypatch.setattr(solver, "COUPLED_UNKNOWNS", 1)
    matrix = np.array([[4.0, 1, 2, 1], [1, 3, 1, 2], [2, 1, 5, 3]])
    entries = [
        (row, column, [matrix[row, column]])
        for row in range(3)
        for column in range(row, 4)
    ]
    entries = create_df(
        spark, "row bigint, column bigint, values array<double>", entries
    )
    assert solver.solve(entries, np.zeros((3, 1)))[:, 0] == pytest.approx(
        np.linalg.solve(matrix[:, :3], matrix[:, 3])
    )
    with pytest.raises(solver.ConvergenceError):
        solver.solve(entries, np.zeros((3, 1)), max_steps=1)


def test_rare_car_model_estimates_stay_accurate_with_high_city_cardinality(spark):
    common_rows = [
        listing(
            str(n), price_mad=50_000 + n, brand="b", model="m", city=f"c{n % 3_100}"
        )
        for n in range(12_400)
    ]
    prices = {"dear": 400_000, "cheap": 20_000}
    rare_rows = [
        listing(f"{name}{n}", price_mad=prices[name], brand="b", model=name)
        for name in prices
        for n in range(3)
    ]
    cars = prepare_priced_cars(
        create_df(spark, LISTINGS.schema, common_rows + rare_rows)
    )
    model = train_on_all(cars)
    assert model.weights.where("term = 'city'").count() == 3_101
    ratios = [
        estimate / price
        for _, price, estimate in tuples(model.estimate(cars.where("model <> 'm'")))
    ]
    assert len(ratios) == 6 and 1 / 1.5 < min(ratios) and max(ratios) < 1.5


def test_saved_model_beats_baseline_on_held_out_listings(
    spark, data_dir, store_dir, cars
):
    estimates_df, metrics = jobs.train_price_model(spark, store_dir, data_dir)
    held_out = table(estimates_df)
    training = table(cars.where("fold <> 0"))
    assert len(held_out) + len(training) == cars.count()
    assert metrics["model_error"] == pytest.approx(
        error(held_out["estimate_mad"], held_out["price_mad"])
    )
    assert metrics["baseline_error"] == pytest.approx(
        error(training["price_mad"].median(), held_out["price_mad"])
    )
    assert metrics["model_error"] < metrics["baseline_error"] / 4
    assert set(tuples(estimates_df)) < set(
        tuples(jobs.price_listings(spark, store_dir, data_dir).rows)
    )


def test_held_out_rows_do_not_leak_through_targets_or_vocabulary(cars):
    perturbed_df = cars.withColumns(
        {
            "price_mad": F.expr("IF(fold = 0, 5000, price_mad)"),
            "city": F.expr("IF(fold = 0, 'elsewhere', city)"),
        }
    )
    fits = [FitSpec(TRAINING_FOLDS), FitSpec(frozenset({0}))]
    before, after = (
        dict(tuples(train(df, fits).estimate(cars), "listing_id", "estimate_mad"))
        for df in (cars, perturbed_df)
    )
    assert after == pytest.approx(before, rel=1e-6)


def test_edge_case_estimates_are_bounded_and_equal_baseline_plus_contributions(
    spark, cars, model
):
    edge_cases = [
        listing("blank"),
        listing(
            "unseen",
            brand="New'${x}",
            model="\\",
            city="Nowhere",
            equipment=["wings", None],
        ),
        listing(
            "extreme", year="2100", mileage_raw=2e6, list_time="9999-01-01T00:00:00Z"
        ),
    ]
    input_df = clean_listings(
        create_df(spark, LISTINGS.schema, edge_cases)
    ).unionByName(cars.drop("fold", "scraped_at"))
    estimates = (
        table(model.estimate(input_df))
        .set_index("listing_id")["estimate_mad"]
        .sort_index()
    )
    assert estimates.between(4_999, 5_000_001).all()

    explanations = table(appraisal.explain_estimates(input_df, model, cars))
    per_car = explanations.groupby("listing_id")
    assert (per_car.size() == len(model.attributes)).all()
    assert np.allclose(
        per_car["contribution_mad"].sum() + per_car["typical_mad"].first(), estimates
    )
    year_effects = explanations[explanations["attribute"] == "year"].merge(
        table(cars), on="listing_id"
    )
    assert year_effects["year"].corr(np.log(year_effects["price_factor"])) > 0.9


def test_tuning_selects_and_saves_candidate_with_lowest_mean_error(
    spark, data_dir, store_dir, cars
):
    trials = table(jobs.tune_price_model(spark, store_dir, data_dir).rows)
    prices = table(cars)
    assert len(trials) == 16 and trials["settings"].nunique() == 4
    best_candidate = trials.groupby("candidate")["model_error"].mean().idxmin()
    assert (trials["chosen"] == (trials["candidate"] == best_candidate)).all()
    for trial in trials.itertuples():
        test, training = (
            prices[(prices["fold"] == trial.fold) == is_test]["price_mad"]
            for is_test in (True, False)
        )
        assert (trial.n_train, trial.n_test) == (len(training), len(test))
        assert trial.baseline_error == pytest.approx(error(training.median(), test))
        assert trial.model_error < trial.baseline_error / 2
    saved_model = PriceModel.load(Store(spark, store_dir), jobs.PRICE_MODEL)
    assert {len(weights) for weights, in tuples(saved_model.weights, "weights")} == {1}


def test_backtest_trains_on_earlier_months_only(cars):
    months = table(evaluation.backtest(cars)).sort_values("month")
    monthly_counts = (
        table(cars)["scraped_at"].dt.strftime("%Y-%m-01").value_counts().sort_index()
    )
    assert (
        list(zip(months["month"].astype(str), months["n_test"]))
        == list(monthly_counts.items())[1:]
    )
    assert list(months["n_train"]) == list(monthly_counts.cumsum())[:-1]
    large_months = months[(months["n_train"] >= 1000) & (months["n_test"] >= 100)]
    assert (
        len(large_months)
        and (large_months["model_error"] < large_months["baseline_error"] / 3).all()
    )


def test_prediction_intervals_cover_about_80_percent_of_held_out_prices(cars):
    ranges = table(appraisal.estimate_price_ranges(cars))
    assert (
        (0 < ranges["low_mad"])
        & ranges["mid_mad"].between(ranges["low_mad"], ranges["high_mad"])
    ).all()
    assert (
        0.74
        < ranges["price_mad"].between(ranges["low_mad"], ranges["high_mad"]).mean()
        < 0.88
    )
    assert (ranges["high_mad"] / ranges["low_mad"]).median() < 1.6


def test_halving_price_flags_bargain_without_changing_estimate(cars):
    before = table(appraisal.find_bargains(cars)).set_index("listing_id")
    prices = before["price_mad"]
    assert error(before["estimate_mad"], prices) < error(prices.median(), prices) / 4
    fair_price_id = (before["price_ratio"] - 1).abs().idxmin()
    discounted_df = cars.withColumn(
        "price_mad",
        F.expr(f"IF(listing_id = '{fair_price_id}', price_mad div 2, price_mad)"),
    )
    after = table(appraisal.find_bargains(discounted_df)).set_index("listing_id")
    assert after["estimate_mad"][fair_price_id] == pytest.approx(
        before["estimate_mad"][fair_price_id], rel=1e-9
    )
    assert (
        after["is_bargain"][fair_price_id] and not before["is_bargain"][fair_price_id]
    )


def test_unpriced_listing_estimates_are_close_to_peer_median(listings, cars, model):
    estimates = table(appraisal.estimate_unpriced(listings, cars, model))
    unpriced = table(
        clean_listings(listings, keep=["price_mad IS NULL AS is_missing"]).where(
            "price_mad IS NULL"
        )
    )
    peer_stats = (
        table(cars)
        .groupby(PEER_GROUP_COLUMNS)["price_mad"]
        .agg(["size", "median"])
        .reset_index()
    )
    joined = unpriced.merge(estimates, on="listing_id").merge(
        peer_stats, on=PEER_GROUP_COLUMNS, how="left"
    )
    assert len(joined) == len(unpriced) == len(estimates)
    assert (joined["n_peers"] == joined["size"].fillna(0)).all()
    assert ((joined["reason"] == "no_price") == joined["is_missing"]).all()
    common_cars = joined[joined["n_peers"] >= 10]
    assert (common_cars["estimate_mad"] / common_cars["median"]).between(
        1 / 1.5, 1.5
    ).mean() >= 0.9


def test_car_model_and_year_have_highest_feature_importance(cars):
    ranked = table(appraisal.attribute_importance(cars)).sort_values("position")
    assert list(ranked["position"]) == list(range(1, 13))
    assert ranked["importance"].is_monotonic_decreasing and ranked[
        "importance"
    ].sum() == pytest.approx(1)
    assert set(ranked["attribute"][:2]) == {"car_model", "year"}


@pytest.mark.parametrize("n_cities, n_cars", [(3, 80), (3_100, 4_000)])
def test_factor_effects_match_closed_form_ridge_solution(spark, n_cities, n_cars):
    rng = random.Random(5)
    cities = [f"a:{n % n_cities}" for n in range(n_cars)]
    levels = pd.DataFrame(
        {"fuel": rng.choices(["diesel", ""], [3, 1], k=n_cars), "city": cities}
    )
    prices = np.array(
        [rng.randrange(50_000, 90_000) * (2 if fuel else 1) for fuel in levels["fuel"]]
    )
    rows = [
        listing(str(n), price_mad=int(prices[n]), **row) for n, row in levels.iterrows()
    ]
    cars = clean_listings(
        create_df(spark, LISTINGS.schema, [*rows, listing("unpriced", city="e")])
    )

    dummies = pd.get_dummies(
        levels.reindex(columns=list(effects.FACTORS), fill_value=""),
        prefix_sep="=",
        dtype=float,
    )
    x = dummies.to_numpy()
    y = np.log(prices) - np.log(prices).mean()
    solution = pd.Series(
        np.linalg.solve(x.T @ x + np.eye(x.shape[1]), x.T @ y), dummies.columns
    )
    counts = dummies.sum()
    mean_effects = {
        factor: (solution * counts / n_cars).filter(like=f"{factor}=").sum()
        for factor in effects.FACTORS
    }
    expected = []
    for name, effect in solution.items():
        factor, level = name.split("=")
        expected.append(
            (
                factor,
                level,
                counts[name],
                pytest.approx(np.exp(effect - mean_effects[factor])),
            )
        )
    assert tuples(effects.estimate_factor_effects(cars)) == sorted(expected)


def test_search_only_estimates_beat_baseline_without_target_leakage(
    spark, data_dir, store_dir, listings, cars
):
    estimates = table(
        jobs.estimate_search_only_listings(spark, store_dir, data_dir).rows
    )
    cards_df = read_table(spark, data_dir, SEARCH_LISTINGS)
    assert set(estimates["listing_id"]) == set(table(cards_df)["listing_id"]) - set(
        table(listings)["listing_id"]
    )
    assert estimates["listing_id"].is_unique and (estimates["estimate_mad"] > 0).all()
    priced = estimates.dropna()
    median_price = table(cars)["price_mad"].median()
    assert (
        error(priced["estimate_mad"], priced["price_mad"])
        < error(median_price, priced["price_mad"]) / 2.5
    )

    uppercase_title = F.translate(
        "title", string.ascii_lowercase, string.ascii_uppercase
    )
    rescored_df = appraisal.estimate_search_only(
        listings,
        cards_df.withColumns({"price_mad": F.lit(9_999), "title": uppercase_title}),
    )
    before = dict(zip(estimates["listing_id"], estimates["estimate_mad"]))
    assert dict(tuples(rescored_df, "listing_id", "estimate_mad")) == pytest.approx(
        before
    )


def test_infers_car_model_from_titles_of_held_out_listings(spark, data_dir, listings):
    predictions = table(
        titles.infer_models(listings, read_table(spark, data_dir, SEARCH_LISTINGS))
    )
    held_out = predictions[predictions["held_out"]].merge(
        table(clean_listings(listings)), on="listing_id"
    )
    assert len(held_out) > 200
    assert (
        (held_out["brand_x"] == held_out["brand_y"])
        & (held_out["model_x"] == held_out["model_y"])
    ).mean() > 0.85


def test_title_classifier_handles_typos_case_and_shared_model_names(spark, as_if_large):
    labels = [("alpha", "van")] * 3 + [("beta", "van"), ("beta", "roadster")] * 2
    examples = [(f"{brand} {name} diesel", brand, name) for brand, name in labels]
    votes = titles.learn_votes(
        create_df(spark, "title string, brand string, model string", examples)
    )
    expected = {
        "BETA VAN": ("beta", "van"),
        "roadstr": ("beta", "roadster"),
        "؟": ("alpha", "van"),
    }
    expected |= dict.fromkeys(["", None], (None, None))
    titles_df = create_df(spark, "listing_id int, title string", enumerate(expected))
    assert [row[1:] for row in tuples(titles.predict_models(titles_df, votes))] == list(
        expected.values()
    )
