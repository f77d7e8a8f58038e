"""k-means over embeddings using integer arithmetic, so results do not depend on partitioning or rounding.

Vectors are projected onto their principal axes once, and each is stored with a *sketch*: its leading
coordinates and the norm of the rest. The squared distance between two sketches, which is the projected
distance plus the squared difference of the residual norms, is a lower bound on that between their vectors.
A centroid whose bound exceeds a known distance is pruned, and exact integer distances are computed only
for the remaining candidates. The projection therefore saves work but never changes an assignment.

Each iteration scans the materialized vectors once. Only sums per cluster and component are shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.batches import Columns, map_batches, sum_batches
from forecourt.sources.scratch import keeps_only_result, materialize

# The centroids and the rotation matrix are held on the driver and sent to every task, at eight bytes per value.
MAX_BROADCAST_VALUES = 2**24

# Up to this norm, squared distances fit in 64 bits.
MAX_NORM = 1_500_000_000

# Safety margin for lower bounds, relative to their squared norms. Far larger than any floating-point error.
_TOLERANCE = 1e-9

# Limits a task's memory use even if no centroid is pruned.
_DIFFERENCES_AT_A_TIME = 2**22


@dataclass(frozen=True)
class ClusteringOptions:
    """Vectors have ``dimensions`` components, each quantized as ``floor(scale * x)``; a sketch keeps ``n_leading``.

    The initial centroids are the vectors with the smallest SHA-256 of ``<seed>:<vec_id>``, in that order.
    """

    n_clusters: int = 8
    rounds: int = 10
    dimensions: int = 64
    scale: int = 1024
    n_leading: int = 16
    seed: int = 3

    def __post_init__(self):
        if (
            self.n_clusters < 1
            or not 0
            < max(self.n_clusters, self.dimensions) * self.dimensions
            <= MAX_BROADCAST_VALUES
        ):
            raise ValueError(
                f"the centroids and the rotation must each have from 1 to {MAX_BROADCAST_VALUES} values"
            )


class PcaProjection(NamedTuple):
    """The mean of the vectors, and their principal axes as columns in descending order of variance."""

    centre: np.ndarray
    axes: np.ndarray
    n_leading: int

    def sketch(self, points: np.ndarray) -> np.ndarray:
        projected = (points - self.centre) @ self.axes
        return np.column_stack(
            [
                projected[:, : self.n_leading],
                np.linalg.norm(projected[:, self.n_leading :], axis=1),
            ]
        )


@keeps_only_result
def cluster_report(
    vectors: DataFrame, options: ClusteringOptions = ClusteringOptions()
) -> DataFrame:
    """Return the final cluster assignment and inertia metrics for each valid ``(vec_id, embedding)`` row.

    The columns are ``(vec_id, cluster, distance, cluster_inertia, inertia, centroid, n_verified)``.
    ``distance`` is squared; the inertias are its sums over the cluster and over all rows, or null on 64-bit
    overflow. ``n_verified`` is the number of centroids that needed an exact distance after pruning.

    Null vectors, vectors of the wrong length and vectors with a null or non-finite component are dropped.
    Ties go to the smaller cluster id, and an empty cluster keeps its centroid. Duplicate rows each count,
    including during initialization; a null id is clustered but chosen last as an initial centroid. With fewer
    vectors than clusters, each initializes its own. Other columns are ignored, and an empty table gives an
    empty report. A scaled vector whose norm exceeds ``MAX_NORM`` raises ``ValueError``: choose a smaller scale.
    """
    stored, projection = _materialize_with_sketches(vectors, options)
    centroids = _refine_centroids(
        stored, projection, _init_centroids(stored, options), options.rounds
    )
    assign = partial(_assign_clusters, centroids, projection.sketch(centroids))
    assigned = materialize(
        map_batches(
            stored,
            assign,
            "vec_id bigint, cluster int, distance bigint, n_verified int",
        )
    )

    inertias = dict(
        assigned.groupBy("cluster")
        .agg(F.sum(F.col("distance").cast("decimal(38, 0)")))
        .collect()
    )
    clusters = {
        "cluster": pa.array(list(inertias), pa.int32()),
        "cluster_inertia": pa.array(
            map(_bigint_or_none, inertias.values()), pa.int64()
        ),
        "inertia": pa.array(
            [_bigint_or_none(sum(inertias.values()))] * len(inertias), pa.int64()
        ),
        "centroid": pa.array(centroids[list(inertias)].tolist(), pa.list_(pa.int64())),
    }
    summaries = F.broadcast(vectors.sparkSession.createDataFrame(pa.table(clusters)))
    columns = [
        "vec_id",
        "cluster",
        "distance",
        "cluster_inertia",
        "inertia",
        "centroid",
        "n_verified",
    ]
    return assigned.join(summaries, "cluster").select(columns)


def find_nearest_centroids(
    points: np.ndarray,
    sketches: np.ndarray,
    centroids: np.ndarray,
    centroid_sketches: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each point's nearest centroid, the squared distance to it, and the number of unpruned candidates."""
    results = []
    chunk_size = max(_DIFFERENCES_AT_A_TIME // centroids.size, 1)
    for start in range(0, len(points), chunk_size):
        chunk = points[start : start + chunk_size]
        chunk_sketches = sketches[start : start + chunk_size]
        squared_norms = (chunk_sketches**2).sum(axis=1)[:, None] + (
            centroid_sketches**2
        ).sum(axis=1)
        lower_bounds = (
            1 - _TOLERANCE
        ) * squared_norms - 2 * chunk_sketches @ centroid_sketches.T
        upper_bounds = ((chunk - centroids[lower_bounds.argmin(axis=1)]) ** 2).sum(
            axis=1
        )
        rows, candidates = np.nonzero(lower_bounds <= upper_bounds[:, None])
        distances = np.full(lower_bounds.shape, np.iinfo(np.int64).max)
        distances[rows, candidates] = ((chunk[rows] - centroids[candidates]) ** 2).sum(
            axis=1
        )
        results.append(
            (distances.argmin(axis=1), distances.min(axis=1), np.bincount(rows))
        )
    return tuple(map(np.concatenate, zip(*results)))


def _materialize_with_sketches(
    vectors: DataFrame, options: ClusteringOptions
) -> tuple[DataFrame, PcaProjection]:
    is_valid = f"size(embedding) = {options.dimensions} AND forall(embedding, x -> abs(double(x)) < double('inf'))"
    quantized = f"transform(embedding, x -> floor({options.scale} * double(x)))"
    points = vectors.filter(is_valid).selectExpr(
        "bigint(vec_id)", f"{quantized} AS point"
    )
    projection = _fit_pca(points, options)

    def with_sketch(batch: pa.RecordBatch) -> Columns:
        sketches = projection.sketch(_to_matrix(batch["point"]))
        list_array = pa.FixedSizeListArray.from_arrays(
            sketches.ravel(), sketches.shape[1]
        ).cast(pa.list_(pa.float64()))
        return {
            "vec_id": batch["vec_id"],
            "point": batch["point"],
            "sketch": list_array,
        }

    schema = "vec_id bigint, point array<bigint>, sketch array<double>"
    return materialize(map_batches(points, with_sketch, schema)), projection


def _fit_pca(points: DataFrame, options: ClusteringOptions) -> PcaProjection:
    """Fit PCA from the Gram matrix of all points. An appended column of ones also yields their sums and count."""

    def compute_moments(batch: pa.RecordBatch) -> np.ndarray:
        augmented = np.column_stack([_to_matrix(batch["point"]), np.ones(len(batch))])
        return np.append(
            augmented.T @ augmented,
            (np.linalg.norm(augmented, axis=1) > MAX_NORM).sum(),
        )

    gram_size = options.dimensions + 1
    totals = sum_batches(
        points.select("point"), compute_moments, gram_size**2 + 1, float
    )
    if n_over_max_norm := int(totals[-1]):
        raise ValueError(
            f"{n_over_max_norm} vectors are too long for exact distances at a scale of {options.scale}"
        )
    gram = totals[:-1].reshape(gram_size, gram_size)
    moments = gram / max(gram[-1, -1], 1)
    centre = moments[-1, :-1]
    axes = np.linalg.eigh(moments[:-1, :-1] - np.outer(centre, centre)).eigenvectors[
        :, ::-1
    ]
    return PcaProjection(centre.round(), axes, options.n_leading)


def _init_centroids(stored: DataFrame, options: ClusteringOptions) -> np.ndarray:
    digest = F.expr(f"sha2('{int(options.seed)}:' || vec_id, 256)")
    sampled = (
        stored.orderBy(digest.asc_nulls_last(), "point")
        .select("point")
        .take(options.n_clusters)
    )
    return np.array([row.point for row in sampled], np.int64).reshape(
        len(sampled), options.dimensions
    )


def _refine_centroids(
    stored: DataFrame, projection: PcaProjection, centroids: np.ndarray, rounds: int
) -> np.ndarray:
    """Iteratively update each centroid to the mean of its points, rounded down. Stop early on convergence."""
    shape = len(centroids), centroids.shape[1] + 1
    for _ in range(rounds):
        aggregate_batch = partial(
            _sum_by_cluster, centroids, projection.sketch(centroids)
        )
        totals = sum_batches(
            stored.drop("vec_id"), aggregate_batch, shape[0] * shape[1]
        ).reshape(shape)
        sums, counts = totals[:, :-1], totals[:, -1:]
        new_centroids = np.where(
            counts > 0, sums // np.maximum(counts, 1), centroids
        ).astype(np.int64)
        if (new_centroids == centroids).all():
            break
        centroids = new_centroids
    return centroids


def _sum_by_cluster(
    centroids: np.ndarray, centroid_sketches: np.ndarray, batch: pa.RecordBatch
) -> np.ndarray:
    """Return a flat array with the sum of each cluster's points followed by their count."""
    points = _to_matrix(batch["point"])
    totals = np.zeros((len(centroids), centroids.shape[1] + 1), np.int64)
    labels, _, _ = find_nearest_centroids(
        points, _to_matrix(batch["sketch"]), centroids, centroid_sketches
    )
    order = np.argsort(labels)
    clusters, starts, counts = np.unique(
        labels[order], return_index=True, return_counts=True
    )
    totals[clusters] = np.column_stack([np.add.reduceat(points[order], starts), counts])
    return totals.ravel()


def _assign_clusters(
    centroids: np.ndarray, centroid_sketches: np.ndarray, batch: pa.RecordBatch
) -> Columns:
    nearest = find_nearest_centroids(
        _to_matrix(batch["point"]),
        _to_matrix(batch["sketch"]),
        centroids,
        centroid_sketches,
    )
    return {
        "vec_id": batch["vec_id"],
        **dict(zip(("cluster", "distance", "n_verified"), nearest)),
    }


def _to_matrix(rows: pa.Array) -> np.ndarray:
    return rows.flatten().to_numpy().reshape(len(rows), -1)


def _bigint_or_none(total) -> int | None:
    return int(total) if total < 2**63 else None
