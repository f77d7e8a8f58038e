"""Tests for URL rules against reference SQL, and for trust and distrust scores against exact solutions."""

import random

import numpy as np
import pytest

from forecourt.llm import link_graph
from forecourt.llm.queries import URL_RULES, read_reference_sql, url_verdicts
from forecourt.llm.url_filter import classify_urls, parse_pages, build_rule_table
from tests.llm import brute_force
from tests.llm.support import collect_by_id, pages, prose
from tests.support import (
    assert_same_rows,
    create_df,
    recorded_plans,
    run_in_duckdb,
    tuples,
)


def links(*hosts):
    return "".join(f'<a href="https://{host}/page">link</a>' for host in hosts)


def run_trust_propagation(spark, weights, seeds, **options):
    edges = create_df(
        spark,
        "source string, target string, weight bigint",
        ((*edge, weight) for edge, weight in weights.items()),
    )
    return collect_by_id(
        link_graph.propagate(
            edges,
            create_df(spark, "host string, trusted boolean", seeds.items()),
            **options,
        )
    )


def assert_matches_exact_scores(scores, weights, seeds, damping=0.85):
    for host, expected in brute_force.compute_trust_scores(
        weights, seeds, damping
    ).items():
        actual = [
            scores.get(host, {}).get(score_name, 0)
            for score_name in ("trust", "distrust")
        ]
        assert actual == pytest.approx(expected, abs=1e-6)


def test_scores_match_exact_solution_when_hub_is_split(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(link_graph, "HUB_EDGES", 5)
    rng = np.random.default_rng(6)
    adjacency = rng.integers(1, 4, (40, 40)) * (rng.random((40, 40)) < 0.04)
    adjacency[0], adjacency[:, 1] = 1, 2
    np.fill_diagonal(adjacency, 0)
    weights = {
        (str(src), str(dst)): int(adjacency[src, dst])
        for src, dst in zip(*adjacency.nonzero())
    }
    seeds = {"0": True, "5": True, "1": False, "9": False}
    assert_matches_exact_scores(
        run_trust_propagation(spark, weights, seeds, damping=0.2), weights, seeds, 0.2
    )


def test_scores_propagate_through_cycles_and_long_chains(spark):
    weights = {(str(n), str(n + 1)): 1 for n in range(40)} | {
        ("40", "38"): 1,
        ("3", "0"): 1,
    }
    seeds = {"0": True, "39": False}
    scores = run_trust_propagation(spark, weights, seeds)
    assert_matches_exact_scores(scores, weights, seeds)
    assert scores["40"]["trust"] > 1e-4
    with pytest.raises(ArithmeticError, match="after 10 steps"):
        run_trust_propagation(spark, weights, seeds, max_steps=10)


def test_extracts_hosts_only_from_followable_links(spark):
    html = """<A class=x HREF = 'HTTP://One.org?q'> <a href=//two.org> <a href="/own"> <abbr href="//no.org">
        <a rel="ugc nofollow" href="//no.org"> <a href="//no.org" rel=nofollow> <a data-href="//no.org">
        <!-- <a href="//no.org"> --> <script>"<a href='//no.org'>"</script> <img alt="<a href=//no.org>">
        <a title="1 > 0" href="https://user@one.org.:443/"> <a href="/out?to=http://no.org">"""
    assert tuples(parse_pages(pages(spark, [(1, None, html * 2)])), "linked_hosts") == [
        (["one.org", "two.org"],)
    ]


def test_applies_rules_before_link_graph_and_handles_edge_case_rows(spark):
    article = f"<article>{prose(50, 1)}</article>"
    cases = [
        (
            "http://good.com/",
            links("friend.org", "both.org") + "x" * 3_000_000,
            "good.com",
            "/",
            "com/",
            "allow",
        ),
        ("http://bad.net/es/1", article, "bad.net", "/es/1", "net/es/", "block"),
        ("http://friend.org/", None, "friend.org", "/", None, "allow"),
        ("http://farm.org/", links("bad.net"), "farm.org", "/", None, "block"),
        ("http://feeder.org/", links("farm.org"), "feeder.org", "/", None, "block"),
        ("http://both.org/", links("bad.net"), "both.org", "/", None, "allow"),
        ("http://mirror.org/", article, "mirror.org", "/", None, "block"),
        (
            "HTTP://É.Example.COM/en/A?x#y",
            "",
            "É.example.com",
            "/en/A",
            "example.com/en/",
            "block",
        ),
        (
            "x://m.www.example.com/en/",
            "",
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("x://notexample.com/en/", "", "notexample.com", "/en/", "com/", "allow"),
        ("x://other.net?to=y://b.net/es/", "", "other.net", "", None, "allow"),
        ("bad.net/es/", links("bad.net"), "", "", None, "allow"),
        (None, None, "", "", None, "allow"),
    ]
    indexed_cases = [(None, cases[3]), (0, cases[0]), *enumerate(cases)]
    with recorded_plans() as plans:
        pages_df = pages(spark, ((n, *case[:2]) for n, case in indexed_cases))
        classified_df = classify_urls(
            pages_df, build_rule_table(spark, URL_RULES * 2), mirrors=True
        )
        assert tuples(classified_df, "page_id", "host", "path", "rule", "verdict") == [
            (n, *case[2:]) for n, case in indexed_cases
        ]
    assert plans and not any(
        node in plan for plan in plans for node in ("Python", "Pandas", "InArrow")
    )


def test_verdicts_match_brute_force_on_random_link_graph(spark):
    rng = random.Random(3)
    article = f"<article>{prose(50, 1)}</article>"
    hosts = [f"site{n}.{rng.choice(['com', 'net', 'org', 'org'])}" for n in range(40)]
    page_links = []
    for _ in range(90):
        host_idx = rng.randrange(40)
        url = f"http://{hosts[host_idx]}{rng.choice(['', '', ':80'])}/{rng.choice(['es', 'fr', 'en'])}/1"
        page_links.append(
            (
                url,
                (
                    rng.sample(hosts[host_idx // 8 * 8 + 8 :], rng.randrange(3))
                    if host_idx < 32
                    else []
                ),
            )
        )
    rows = [
        (n, url, article + links(*(f"{host}:443" for host in linked_hosts)))
        for n, (url, linked_hosts) in enumerate(page_links)
    ]
    expected = brute_force.url_verdicts(page_links, URL_RULES)
    assert {(None, "block"), (None, "allow")} < set(expected)
    classified_df = classify_urls(
        pages(spark, rows), build_rule_table(spark, URL_RULES)
    )
    assert [
        row[1:] for row in tuples(classified_df, "page_id", "rule", "verdict")
    ] == expected


def test_sample_rules_match_reference_sql(spark, data_dir):
    expected = run_in_duckdb(read_reference_sql("url_rule_matches"), data_dir)
    assert_same_rows(
        url_verdicts(spark, data_dir).select(expected.column_names).toArrow(), expected
    )


def test_empty_tables(spark):
    assert (
        tuples(
            classify_urls(
                pages(spark, []), build_rule_table(spark, [(None, None, None)])
            )
        )
        == []
    )
