"""Fit multiple robust ridge regressions on sparse features in a few shared scans.

Cross-validation, tuning and backtests fit the same model on many subsets of the same rows. A linear
fit needs only the cross-product sums of co-occurring features, so a single scan aggregates them
for all fits into a sparse table. Later scans downweight rows with large residuals under the previous
solution, such as prices with an extra zero (iteratively reweighted least squares).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from forecourt.concurrency import run_in_parallel
from forecourt.pricing.solver import sum_vectors_by_key, to_list_array, solve
from forecourt.shipping import ship_library
from forecourt.sources.scratch import materialize

SCANS = 3

# Maximum number of weights (8 bytes each) sent to a task at once. Fits are batched to stay within this limit.
MAX_SENT_WEIGHTS = 2**25

# Features of this term are not regularized.
INTERCEPT = "intercept"


class TooManyLevelsError(ValueError):
    """Raised when even a single fit has too many weights to send to every task."""


@dataclass(frozen=True)
class RidgeSettings:
    """``penalty`` is the L2 regularization strength. A row whose residual is ``outlier_scale`` gets half weight."""

    penalty: float = 0.3
    outlier_scale: float = 0.3


DEFAULT_SETTINGS = RidgeSettings()


@dataclass(frozen=True)
class FitSpec:
    """The training folds and hyperparameters of one regression."""

    folds: frozenset[int]
    settings: RidgeSettings = DEFAULT_SETTINGS


def fit_ridge(
    design: DataFrame, fits: Sequence[FitSpec], scans: int = SCANS
) -> DataFrame:
    """Return ``(term, level, n_rows, weights)`` for every observed feature, with one weight per fit.

    ``design`` has columns ``fold``, ``target`` and ``features``, an array of distinct ``(term, level, value)``.
    It is read twice. A feature absent from a fit's folds gets weight 0 in that fit. The result is materialized.
    Features are never dropped: having more than ``MAX_SENT_WEIGHTS`` raises :class:`TooManyLevelsError`.
    """
    spark = design.sparkSession
    ship_library(spark)
    levels = design.selectExpr("inline(features)").groupBy("term", "level").count()
    nonzero = "filter(features, feature -> feature.value <> 0)"
    hashed = f"transform({nonzero}, one -> struct(xxhash64(one.term, one.level) AS key, one.value AS value))"
    levels, training_df = run_in_parallel(
        spark,
        lambda: materialize(levels.selectExpr("*", "xxhash64(term, level) AS key")),
        lambda: materialize(
            design.selectExpr("fold", "target", f"{hashed} AS features")
        ),
    )
    if (n_levels := levels.count()) > MAX_SENT_WEIGHTS:
        raise TooManyLevelsError(
            f"{n_levels} levels are more than the {MAX_SENT_WEIGHTS} weights that tasks are sent"
        )
    features = levels.selectExpr(
        "key", "count", f"term <> '{INTERCEPT}' AS is_penalised"
    ).toArrow()
    features = features.sort_by([("count", "descending"), ("key", "ascending")])

    weights_df = levels.selectExpr("*", "CAST(array() AS array<double>) AS weights")
    for batch in batched(fits, MAX_SENT_WEIGHTS // max(n_levels, 1)):
        batch_weights = pa.table(
            {
                "key": features["key"],
                "more": to_list_array(_fit_batch(training_df, features, batch, scans)),
            }
        )
        joined = weights_df.join(spark.createDataFrame(batch_weights), "key")
        weights_df = materialize(
            joined.selectExpr(*levels.columns, "concat(weights, more) AS weights")
        )
    return weights_df.selectExpr("term", "level", "count AS n_rows", "weights")


def _fit_batch(
    training_df: DataFrame, features: pa.Table, fits: Sequence[FitSpec], scans: int
) -> np.ndarray:
    """Fit a batch of regressions and return weights of shape ``(n_features, n_fits)``."""
    keys = features["key"].to_numpy()
    ridge = np.outer(
        features["is_penalised"].to_numpy(),
        [float(fit.settings.penalty) for fit in fits],
    )

    weights = np.zeros(ridge.shape)
    for scan in range(scans):
        scales = np.array(
            [fit.settings.outlier_scale if scan else np.inf for fit in fits]
        )
        products = training_df.mapInArrow(
            _sum_products(keys, [sorted(fit.folds) for fit in fits], scales, weights),
            "row bigint, column bigint, values array<double>",
        )
        weights = solve(
            materialize(sum_vectors_by_key(products, ["row", "column"], len(fits))),
            ridge,
        )
    return weights


def _sum_products(
    keys: np.ndarray, folds: list[list[int]], scales: np.ndarray, weights: np.ndarray
) -> Callable:
    """Return a ``mapInArrow`` function that computes weighted cross-product sums per feature pair and fit.

    The target is treated as an extra feature, so its products are aggregated in the same way.
    """
    target_index = len(keys)
    augmented_weights = np.vstack([weights, np.full(len(folds), -1.0)])

    def aggregate_group(
        fold: np.ndarray, indices: np.ndarray, values: np.ndarray
    ) -> pd.DataFrame:
        """Sum the products of samples with the same feature count, given as matrices with one row per sample."""
        residuals = np.einsum("rs,rsf->rf", values, augmented_weights[indices])
        sample_weights = np.column_stack(
            [np.isin(fold, fit_folds) for fit_folds in folds]
        ) / (1 + (residuals / scales) ** 2)
        left, right = (side[:-1] for side in np.triu_indices(indices.shape[1]))
        pairs = np.minimum(indices[:, left], indices[:, right]) << 32 | np.maximum(
            indices[:, left], indices[:, right]
        )
        codes, unique_pairs = pd.factorize(pairs.ravel())
        products = values[:, left] * values[:, right]
        sums = [
            np.bincount(codes, (products * sample_weight[:, None]).ravel())
            for sample_weight in sample_weights.T
        ]
        return pd.DataFrame(np.column_stack(sums), index=unique_pairs, dtype=float)

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        key_index = pd.Index(keys)
        for batch in batches:
            fold = batch["fold"].to_numpy()
            target = batch["target"].to_numpy()
            lengths = batch["features"].value_lengths().to_numpy()
            features = batch["features"].flatten()
            indices = key_index.get_indexer(features.field("key").to_numpy())
            values = features.field("value").to_numpy()
            offsets, sums = np.cumsum(lengths) - lengths, []
            for length in np.unique(lengths):
                mask = lengths == length
                positions = offsets[mask, None] + np.arange(length)
                group_indices = np.insert(
                    indices[positions], length, target_index, axis=1
                )
                sums.append(
                    aggregate_group(
                        fold[mask],
                        group_indices,
                        np.column_stack([values[positions], target[mask]]),
                    )
                )
            total = pd.concat(sums).groupby(level=0).sum()
            row, column = np.divmod(total.index.to_numpy(), 2**32)
            yield pa.record_batch(
                {
                    "row": row,
                    "column": column,
                    "values": to_list_array(total.to_numpy()),
                }
            )

    return aggregate_batches
