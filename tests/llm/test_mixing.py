"""Tests that source targets match iterative water-filling and that the sampled mix meets them."""

import random
from collections import Counter

import pytest

from forecourt.llm.mixing import assign_cyclic_weights, mix_report, mix_sources
from forecourt.llm.queries import source_mix
from tests.llm import brute_force
from tests.llm.support import documents
from tests.support import create_df, collect_records, tuples


def assert_meets_targets(report, tolerance):
    sizes, sampled_sizes = Counter(), Counter()
    for row in report:
        sizes[row["source"]] += row["size"]
        sampled_sizes[row["source"]] += row["taken"]
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = brute_force.water_fill(
        sizes, {source: (5, 2, 1)[n % 3] for n, source in enumerate(sorted_sources)}
    )
    assert {row["source"]: row["target"] for row in report} == pytest.approx(targets)
    assert dict(sampled_sizes) == pytest.approx(targets, rel=tolerance)
    for row in report:
        assert row["source_size"] == sizes[row["source"]]
        assert row["taken"] == row["copies"] * row["size"] <= 3 * row["size"]
        assert (
            not row["size"]
            or abs(row["copies"] - row["target"] / row["source_size"]) < 1
        )


def test_sample_mix_meets_targets(spark, data_dir, sample_texts):
    report = collect_records(source_mix(spark, data_dir))
    sizes = {
        doc_id: len(brute_force.words(text)) for doc_id, text in sample_texts.items()
    }
    assert {row["doc_id"]: row["size"] for row in report} == sizes
    assert_meets_targets(report, 0.06)


def test_meets_targets_with_cascading_caps_and_skew_regardless_of_partitioning(
    spark, as_if_large
):
    rng = random.Random(3)
    counts = {
        "A": 20,
        "B": 6_000,
        "a": 100,
        "é": 900,
        "\uffff": 300,
        "🚗": 500,
        None: 400,
    }
    sources = [source for source, n in counts.items() for _ in range(n)]
    rows = [
        (n, "w " * rng.randint(1, 40), source) for n, source in enumerate(sources)
    ] + [(-1, " ", "blank")]
    docs = documents(spark, rows)
    weights = assign_cyclic_weights(docs, (5, 2, 1))
    report = collect_records(mix_report(docs, weights))
    assert_meets_targets(report, 0.002)

    copies = Counter(
        doc_id
        for doc_id, in tuples(mix_sources(docs.repartition(5), weights), "doc_id")
    )
    assert copies == {row["doc_id"]: row["copies"] for row in report if row["copies"]}


def test_edge_case_rows_and_weights(spark):
    rows = [
        (None, "a b", None),
        (1, None, "x"),
        (2, "", "x"),
        (3, "c", "x"),
        (3, "c", "x"),
        (4, "w " * 500_000, "y"),
    ]
    docs = documents(spark, rows)
    weights = create_df(
        spark,
        "source string, weight int",
        [(None, 1), ("x", 1), ("x", None), ("absent", 9)],
    )
    assert tuples(mix_report(docs, weights), "doc_id", "size", "target", "taken") == [
        (None, 2, 6, 6),
        (1, 0, 6, 0),
        (2, 0, 6, 0),
        (3, 1, 6, 3),
        (3, 1, 6, 3),
        (4, 500_000, 0, 0),
    ]
    mixed_df = mix_sources(docs, weights, max_epochs=2)
    assert sorted(mixed_df.columns) == sorted(docs.columns)
    assert tuples(mixed_df, "doc_id", "epoch") == [
        (None, 1),
        (None, 2),
        (3, 1),
        (3, 1),
        (3, 2),
        (3, 2),
    ]


def test_empty_table(spark):
    docs = documents(spark, [])
    assert tuples(mix_report(docs, assign_cyclic_weights(docs, [1]))) == []
