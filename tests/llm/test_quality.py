"""Tests for quality metrics against a brute-force reference, and for verdicts on hosts with known failure rates."""

import random
import statistics

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from forecourt.llm import quality
from forecourt.llm.queries import document_quality, read_reference_sql
from tests.llm import brute_force
from tests.llm.support import collect_by_id, documents, prose
from tests.support import (
    assert_same_rows,
    create_df,
    collect_records,
    run_in_duckdb,
    tuples,
)

SYMBOL_HEAVY_TEXT = " | ".join(prose(60, "table").split())


@given(
    st.lists(
        st.none() | st.text("ab #\n\t\r\x0b\x1c\xa0é🚗", max_size=40),
        min_size=1,
        max_size=5,
    )
)
def test_metrics_match_brute_force(texts):
    ids = list(range(len(texts)))
    batch = pa.record_batch(
        {"doc": ids, "doc_id": ids, "host": ids, "text": pa.array(texts, "string")}
    )
    metrics = quality._compute_metrics(batch)
    for row, text in enumerate(texts):
        assert {
            name: metrics[name][row] for name in quality.METRIC_COLUMNS
        }.items() <= brute_force.compute_quality_metrics(text).items()


def test_sample_metrics_match_reference_sql(spark, data_dir):
    expected = run_in_duckdb(read_reference_sql("document_measures"), data_dir)
    assert_same_rows(
        document_quality(spark, data_dir).select(expected.column_names).toArrow(),
        expected,
    )


def test_host_failure_rate_determines_filter_strictness(spark):
    hosts = {"good": (97, 1), "mixed": (60, 38), "spam": (3, 95), "new": (0, 0)}
    rows = [
        (text, host)
        for host, (n_clean, n_short) in hosts.items()
        for text in [prose(60, host)] * (n_clean + 1)
        + ["short"] * n_short
        + [SYMBOL_HEAVY_TEXT] * (4 if host == "new" else 1)
    ]
    report = collect_records(
        quality.quality_report(
            documents(spark, ((n, *row) for n, row in enumerate(rows)))
        )
    )
    verdicts = {row["host"]: row["host_verdict"] for row in report}
    assert verdicts == {
        "good": "trust",
        "mixed": "screen",
        "spam": "reject",
        "new": "screen",
    }
    accepted = {(row["host"], *row["failed_rules"]) for row in report if row["kept"]}
    assert accepted == {("good",), ("good", "many_symbols"), ("mixed",), ("new",)}


def test_filter_matches_reference_calculation_on_random_hosts(spark):
    rng = random.Random(7)
    clean_text = prose(60, "fine")
    hosts = {}
    for host in map(str, range(40)):
        failure_prob = rng.betavariate(0.6, 1)
        weights = [1 - failure_prob, failure_prob / 2, failure_prob / 2]
        hosts[host] = rng.choices(
            [clean_text, SYMBOL_HEAVY_TEXT, "short"], weights, k=rng.randint(1, 60)
        )
    failure_rates = {
        host: 1 - texts.count(clean_text) / len(texts) for host, texts in hosts.items()
    }
    mean = statistics.mean(failure_rates.values())
    noise = statistics.mean(1 / len(texts) for texts in hosts.values())
    prior_strength = max(
        (1 - noise)
        / (statistics.variance(failure_rates.values()) / (mean * (1 - mean)) - noise)
        - 1,
        2,
    )

    rows, expected = [], []
    for host, texts in hosts.items():
        posterior_rate = (failure_rates[host] * len(texts) + mean * prior_strength) / (
            len(texts) + prior_strength
        )
        rows += [(len(rows) + n, text, host) for n, text in enumerate(texts)]
        expected += [
            posterior_rate
            <= {clean_text: 0.75, SYMBOL_HEAVY_TEXT: 0.1, "short": -1}[text]
            for text in texts
        ]
    assert tuples(
        quality.quality_report(documents(spark, rows)), "doc_id", "kept"
    ) == list(enumerate(expected))


def test_fit_beta_prior_recovers_true_parameters(spark):
    rng = np.random.default_rng(1)
    sizes = np.append(rng.integers(1, 60, 20_000), 10**6)
    hosts = zip(
        sizes.tolist(), rng.binomial(sizes, rng.beta(2, 8, len(sizes))).tolist()
    )
    assert quality.fit_beta_prior(
        create_df(spark, "n_docs bigint, n_failed bigint", hosts)
    ) == pytest.approx((2, 8), rel=0.1)


def test_edge_case_rows(spark, as_if_large):
    clean_text = prose(50, 1)
    long_text = prose(400_000, 2)
    rows = [
        (None, clean_text),
        (1, None),
        (2, "", "a"),
        (3, clean_text, "a"),
        (3, clean_text, "a"),
        (3, "few", "a"),
        (4, long_text),
    ]
    docs = documents(spark, rows)
    assert tuples(quality.quality_report(docs), "doc_id", "n_words", "kept") == [
        (None, 50, True),
        (1, 0, False),
        (2, 0, False),
        (3, 1, False),
        (3, 50, True),
        (3, 50, True),
        (4, 400_000, True),
    ]
    filtered_df = quality.filter_quality(docs)
    assert filtered_df.columns == docs.columns
    assert tuples(filtered_df, "doc_id", "text") == [
        (None, clean_text),
        (3, clean_text),
        (3, clean_text),
        (4, long_text),
    ]


def test_empty_table(spark):
    assert collect_by_id(quality.quality_report(documents(spark, []))) == {}
