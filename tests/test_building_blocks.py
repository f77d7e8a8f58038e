"""Tests comparing the skew-resistant operators with brute-force implementations on data with a hot key."""

import random
from collections import deque

import hypothesis
import numpy as np
import pytest
from hypothesis import strategies as st
from pyspark.sql import functions as F

from forecourt.operators import merge
from forecourt.operators.graphs import connected_components, compute_bfs_depths
from forecourt.operators.quantiles import exact_quantiles
from forecourt.operators.skew import salted_join
from forecourt.operators.windows import (
    next_non_null,
    group_sum,
    apply_blockwise_window,
    previous_non_null,
    running_sum,
    with_range_blocks,
)
from tests.support import create_df, settings, tuples

KEYS = st.sampled_from(["", "a", "A", "a ", "b"])
VALUES = st.none() | st.integers(0, 9)


@pytest.fixture
def skewed(spark):
    rng = random.Random(1)
    rows = [
        (
            "hot" if n % 2 else f"k{rng.randrange(40)}",
            n,
            rng.choice([None, None, rng.randrange(20)]),
        )
        for n in range(1200)
    ]
    # Add a long run of nulls so that non-null values must be propagated across entire blocks.
    rows = [
        (key, n, None if 200 < n < 1000 and key == "hot" else value)
        for key, n, value in rows
    ]
    return create_df(spark, "key string, n int, value int", rows)


@hypothesis.settings(max_examples=6, deadline=None, database=None, derandomize=True)
@hypothesis.given(
    st.dictionaries(KEYS, VALUES), st.lists(st.tuples(KEYS, VALUES), max_size=12)
)
def test_insert_and_upsert_match_row_by_row_load(spark, existing, updates):
    indexed_updates = [(key, value, n) for n, (key, value) in enumerate(updates)]
    existing_df = create_df(spark, "key string, value int", existing.items())
    batch_df = create_df(
        spark,
        "key string, value int, n int",
        indexed_updates[::-1] + indexed_updates[::2],
    ).repartition(3)
    first_write_wins = dict(updates[::-1]) | existing
    last_write_wins = existing | dict(updates)
    assert tuples(merge.insert_new(existing_df, batch_df, ["key"], ["n"])) == sorted(
        first_write_wins.items()
    )
    assert tuples(merge.upsert(existing_df, batch_df, ["key"], ["n"])) == sorted(
        last_write_wins.items()
    )


@pytest.mark.parametrize("by", [["key"], []])
def test_blockwise_windows_match_native_windows(skewed, as_if_large, by):
    blocked_df = with_range_blocks(skewed, *by, "n")
    sums = {"so_far": running_sum("n"), "size": group_sum("1")}
    actual_df = apply_blockwise_window(
        blocked_df,
        by,
        ["n"],
        **sums,
        before=previous_non_null("value"),
        after=next_non_null("value"),
    )
    partition_clause = "PARTITION BY key" if by else ""
    expected_df = skewed.selectExpr(
        "*",
        f"sum(n) OVER ({partition_clause} ORDER BY n) AS so_far",
        f"count(*) OVER ({partition_clause}) AS size",
        f"lag(value) IGNORE NULLS OVER ({partition_clause} ORDER BY n) AS before",
        f"lead(value) IGNORE NULLS OVER ({partition_clause} ORDER BY n) AS after",
    )
    assert tuples(actual_df.drop("block")) == tuples(expected_df)
    assert blocked_df.where("key = 'hot'").select("block").distinct().count() >= 4


def test_exact_quantiles_match_numpy_interpolation(skewed, as_if_large):
    quantiles = {"lowest": 0.0, "p25": 0.25, "median": 0.5, "p90": 0.9, "highest": 1.0}
    groups = skewed.toPandas().dropna().groupby("key")["value"]
    expected = [
        (
            key,
            len(values),
            *map(pytest.approx, np.quantile(values, [*quantiles.values()])),
        )
        for key, values in groups
    ]
    assert tuples(exact_quantiles(skewed, ["key"], "value", quantiles)) == expected


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_matches_native_join_and_distributes_hot_key(
    spark, skewed, as_if_large, how
):
    left_df = skewed.withColumn("key", F.expr("nullif(key, 'k1')"))
    lookup_df = create_df(
        spark,
        "key string, label string",
        [("hot", "h"), ("k2", "x"), ("unused", "u"), (None, "null")],
    )
    joined_df = salted_join(left_df, lookup_df, ["key"], ["n"], how, rows_per_salt=10)
    assert tuples(joined_df) == tuples(left_df.join(lookup_df, "key", how))
    joined_pdf = joined_df.withColumn("task", F.spark_partition_id()).toPandas()
    assert (
        joined_pdf[joined_pdf["key"] == "hot"]["task"]
        .value_counts(normalize=True)
        .max()
        < 1 / 3
    )


@pytest.mark.parametrize("few_links", [0, 1_000])
def test_connected_components_on_chain_star_pair_and_self_loop(
    spark, as_if_large, monkeypatch, few_links
):
    monkeypatch.setattr("forecourt.operators.graphs.FEW_LINKS", few_links)
    components = [[f"chain{n:03d}" for n in range(150)], ["pair", "mate"], ["loop"]]
    edges = [edge for nodes in components for edge in zip(nodes, nodes[1:])] + [
        ("loop", "loop"),
        ("mate", "pair"),
    ]
    components.append(["hub", *(f"spoke{n}" for n in range(100))])
    edges += [(spoke, "hub") for spoke in components[-1][1:]]
    actual_pdf = connected_components(
        create_df(spark, "source string, target string", edges)
    ).toPandas()
    assert sorted(
        map(sorted, actual_pdf.groupby("component")["node"].agg(list))
    ) == sorted(map(sorted, components))


def test_bfs_depths_match_reference_implementation(spark):
    rng = random.Random(2)
    edges = [
        (str(n), str(max(0, n + rng.randint(-9, 9))))
        for n in range(40)
        for _ in range(4)
    ] + [("island", "0")]
    depths, queue = {"0": 0, "alone": 0}, deque(["0"])
    while queue:
        node = queue.popleft()
        for target in {
            target for source, target in edges if source == node
        } - depths.keys():
            depths[target] = depths[node] + 1
            queue.append(target)
    seeds_df = create_df(spark, "node string", [("0",), ("0",), ("alone",)])
    assert max(depths.values()) > 3
    assert tuples(
        compute_bfs_depths(
            create_df(spark, "source string, target string", edges), seeds_df
        )
    ) == sorted(depths.items())


def test_bfs_handles_small_frontier_after_large_seed_set(spark):
    seeds_df = spark.range(5_000).selectExpr("string(id) AS node")
    edges_df = create_df(
        spark,
        "source string, target string",
        [("0", "a"), ("a", "b"), ("a", "7"), ("b", "a"), ("b", "c")],
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "5k"}):
        depths_df = compute_bfs_depths(edges_df, seeds_df)
    assert tuples(depths_df.where("depth > 0")) == [("a", 1), ("b", 2), ("c", 3)]
