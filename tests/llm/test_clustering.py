"""Compare pruned cluster assignment with exhaustive search. Vectors outside the sample dataset are synthetic."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from forecourt.llm import clustering
from forecourt.llm.clustering import (
    ClusteringOptions,
    PcaProjection,
    cluster_report,
    find_nearest_centroids,
)
from forecourt.llm.queries import embedding_clusters
from tests.llm import brute_force
from tests.support import create_df, tuples

COLUMNS = ("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def vectors(spark, rows):
    conflicting_columns = (
        F.lit("extra").alias(name)
        for name in ("point", "sketch", "cluster", "distance", "x")
    )
    return create_df(spark, "vec_id bigint, embedding array<double>", rows).select(
        "*", *conflicting_columns
    )


def collect_by_vec_id(report_df):
    return {vec_id: tuple(values) for vec_id, *values in tuples(report_df, *COLUMNS)}


@given(
    st.integers(0, 2**32),
    st.sampled_from([1, 3, 1_000, 500_000_000]),
    st.integers(0, 6),
)
def test_assignments_are_rotation_invariant_including_ties(seed, scale, n_leading):
    rng = np.random.default_rng(seed)
    points, centroids = (
        rng.integers(-1, 2, (n, 6)) * scale + rng.integers(0, 2, (n, 6))
        for n in (80, 9)
    )
    projection = PcaProjection(
        points[0].astype(float), np.linalg.qr(rng.normal(size=(6, 6))).Q, n_leading
    )
    sketches = projection.sketch(points)
    centroid_sketches = projection.sketch(centroids)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(clustering, "_DIFFERENCES_AT_A_TIME", 1_000)
        assignments, distances, _ = find_nearest_centroids(
            points, sketches, centroids, centroid_sketches
        )
    exact_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (assignments == exact_distances.argmin(axis=1)).all() and (
        distances == exact_distances.min(axis=1)
    ).all()


def test_sample_embedding_clusters_match_brute_force(spark, data_dir):
    table = pq.read_table(f"{data_dir}/embeddings.parquet").to_pydict()
    expected = brute_force.k_means(dict(zip(table["vec_id"], table["embedding"])))
    result_df = embedding_clusters(spark, data_dir)
    assert [data_type for _, data_type in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
        "bigint",
        "string",
    ]
    assert tuples(result_df) == [
        (vec_id, *values, brute_force.sha256(",".join(map(str, centroid))))
        for vec_id, (*values, centroid) in sorted(expected.items())
    ]


def test_bounds_prune_most_centroids_for_low_rank_data(spark, as_if_large):
    rng = np.random.default_rng(1)
    embeddings = rng.normal(size=(300, 3)) @ rng.normal(size=(3, 24)) + rng.normal(
        5, 0.05, (300, 24)
    )
    options = ClusteringOptions(n_clusters=20, rounds=3, dimensions=24, n_leading=3)
    report_df = cluster_report(
        vectors(spark, enumerate(embeddings.tolist())).repartition(5), options
    )
    assert collect_by_vec_id(report_df) == brute_force.k_means(
        dict(enumerate(embeddings.tolist())), 20, 3
    )
    assert report_df.agg(F.avg("n_verified")).first()[0] < 2


def test_drops_invalid_vectors_and_keeps_null_and_duplicate_ids(spark):
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0, 2.0, 3.0],
        [1.0, None],
        [1.0, np.nan],
        [-np.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors, 10),
        (1, [0.5, -0.0001]),
        (1, [0.5, -0.0001]),
        (None, [1_000_000.0, 0.0]),
    ]
    assert tuples(
        cluster_report(vectors(spark, rows), ClusteringOptions(dimensions=2)), *COLUMNS
    ) == [
        (None, 2, 0, 0, 0, [1_024_000_000, 0]),
        *[(1, 0, 0, 0, 0, [512, -1])] * 2,
    ]


def test_inertia_is_null_on_overflow_and_excessive_norms_are_rejected(spark):
    large_norm_df = vectors(spark, [(n, [(-1) ** n * 1e6]) for n in range(10)])
    options = ClusteringOptions(n_clusters=1, dimensions=1)
    assert set(
        tuples(cluster_report(large_norm_df, options), "distance", "inertia")
    ) == {(1_024_000_000**2, None)}
    with pytest.raises(ValueError, match="1 vectors are too long"):
        cluster_report(vectors(spark, [(1, [1e30])]), options)


def test_empty_table(spark):
    assert tuples(cluster_report(vectors(spark, []))) == []
