"""URL filtering: allow or block pages by rule, falling back to the host's link graph scores.

A host is a trusted seed if the rules allow most of its pages, and a blocked seed if they block most
of them. Graph nodes are keyed by *site*: the host name without userinfo, port or trailing dot.
This module uses only built-in Spark SQL functions.
"""

from __future__ import annotations

import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.html import extract_link_attribute, extract_link_tags
from forecourt.functions.literals import json_literal, text_literal
from forecourt.llm.link_graph import propagate
from forecourt.operators.skew import salted_join, with_group_aggregates
from forecourt.sources.scratch import materialize

_URL_PARTS_PATTERN = text_literal(r"://([^/?#]*)([^?#]*)")
_LINK_HOST_PATTERN = text_literal(r"^\s*(?i:https?:)?//([^/\\?#\s]+)")
_NOFOLLOW_REL_PATTERN = text_literal(r"(?i)\b(?:nofollow|sponsored|ugc)\b")
_USERINFO_AND_PORT_PATTERN = text_literal(r"^.*@|\.?(?::[0-9]*)?\z")
_ARTICLE_PATTERN = text_literal(r"(?is)<article(?:\s[^<>]*+)?>(.*?)(?:</article|\z)")


def build_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build a rules DataFrame from a small list of ``(verdict, host, path)`` tuples."""
    rows = [dict(zip(("verdict", "host", "path"), rule)) for rule in rules]
    return spark.sql(
        f"SELECT inline({json_literal(rows, 'array<struct<verdict:string,host:string,path:string>>')})"
    )


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    min_distrust: float = 0.01,
    distrust_ratio: float = 2.0,
    mirrors: bool = False,
) -> DataFrame:
    """Classify each page as ``allow`` or ``block``, returning ``(page_id, host, path, rule, verdict, trust, distrust)``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#`` and is ASCII-lowercased. The
    path continues up to ``?`` or ``#``. A ``(verdict, host, path)`` rule matches its host and all
    subdomains by path prefix. The longest rule takes precedence, with ties broken by the longer host, then
    ``block``. If no rule matches, a page is blocked when its host's distrust is at least ``min_distrust``
    and more than ``distrust_ratio`` times its trust, so unknown hosts are allowed.

    The graph contains the navigable links that are not marked nofollow, sponsored or ugc. With ``mirrors``,
    each page also gets an edge to the first page with identical articles. This catches mirrors of blocked
    sites, but spreads distrust to most hosts when articles are widely syndicated.

    A null URL, or one without ``://``, has an empty host and path and is excluded from the graph. Null or empty
    HTML has no links, and long pages are not truncated. Rules without a host or verdict are ignored, and a
    null rule path matches every path. Duplicate rows are each counted and returned. Other columns are
    ignored, and empty input gives an empty result.
    """
    parsed_pages = materialize(
        parse_pages(pages).drop(*([] if mirrors else ["articles"]))
    )
    rules_by_host = materialize(
        _rules_by_host(parsed_pages.select("host").distinct(), rules)
    )
    rule_verdicts = materialize(
        salted_join(
            parsed_pages.select("page_id", "host", "site", "path"),
            rules_by_host,
            ["host"],
            ["page_id", "path"],
        )
        .selectExpr(
            "*", "get(filter(rules, rule -> startswith(path, rule.path)), 0) AS best"
        )
        .selectExpr(
            "page_id",
            "host",
            "site",
            "path",
            "best.host || best.path AS rule",
            "best.verdict",
        )
    )
    seeds = (
        rule_verdicts.filter("site <> ''")
        .groupBy("site")
        .agg(
            *(
                F.expr(f"2 * count_if(verdict = '{verdict}') > count(*) AS {verdict}")
                for verdict in ("allow", "block")
            )
        )
        .filter("allow OR block")
        .selectExpr("site AS host", "allow AS trusted")
    )
    scores = propagate(
        build_host_edges(parsed_pages, mirrors), seeds
    ).withColumnRenamed("host", "site")
    scored_pages = salted_join(rule_verdicts, scores, ["site"], ["page_id", "path"])
    is_distrusted = (
        f"distrust >= {min_distrust} AND distrust > {distrust_ratio} * trust"
    )
    return (
        scored_pages.fillna(0.0, ["trust", "distrust"])
        .withColumn(
            "verdict",
            F.expr(f"coalesce(verdict, if({is_distrusted}, 'block', 'allow'))"),
        )
        .select("page_id", "host", "path", "rule", "verdict", "trust", "distrust")
    )


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse pages into ``(page_id, host, path, linked_hosts, articles, site)``.

    ``articles`` is a hash of the concatenated contents of the page's ``<article>`` elements.
    """
    host, path = (
        f"coalesce(regexp_extract(url, {_URL_PARTS_PATTERN}, {group}), '')"
        for group in (1, 2)
    )
    followable_links = f"filter({extract_link_tags('html')}, link -> {extract_link_attribute('link', 'rel')} NOT RLIKE {_NOFOLLOW_REL_PATTERN})"
    target_host = _normalize_host(
        _ascii_lower(
            f"regexp_extract({extract_link_attribute('link', 'href')}, {_LINK_HOST_PATTERN}, 1)"
        )
    )
    has_articles = F.col("articles").rlike(r"\S")
    return pages.selectExpr(
        "page_id",
        f"{_ascii_lower(host)} AS host",
        f"{path} AS path",
        f"array_remove(array_distinct(transform({followable_links}, link -> {target_host})), '') AS linked_hosts",
        f"array_join(regexp_extract_all(html, {_ARTICLE_PATTERN}), '') AS articles",
    ).withColumns(
        {
            "articles": F.when(has_articles, F.xxhash64("articles")),
            "site": F.expr(_normalize_host("host")),
        }
    )


def build_host_edges(parsed_pages: DataFrame, mirrors: bool = False) -> DataFrame:
    """Return ``(source, target, weight)`` edges, weighted by how many pages of one site point to another."""
    edges = parsed_pages.selectExpr("site AS source", "explode(linked_hosts) AS target")
    if mirrors:
        article_pages = parsed_pages.filter(
            "articles IS NOT NULL AND site <> ''"
        ).select("articles", "page_id", "site")
        agg_exprs = (
            "min(struct(page_id IS NULL, page_id, site)).site AS origin",
            "count(*) AS n_pages",
        )
        duplicates = with_group_aggregates(
            article_pages, ["articles"], ["page_id"], *agg_exprs, having="n_pages > 1"
        )
        edges = edges.union(duplicates.select("site", "origin"))
    return (
        edges.filter("source NOT IN ('', target)")
        .groupBy("source", "target")
        .agg(F.count("*").alias("weight"))
    )


def _normalize_host(host: str) -> str:
    return f"regexp_replace({host}, {_USERINFO_AND_PORT_PATTERN}, '')"


def _ascii_lower(text: str) -> str:
    return f"translate({text}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def _rules_by_host(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Return ``(host, rules)`` with the rules for each host and its parent domains, in order of precedence."""
    rules = rules.filter(
        "host IS NOT NULL AND verdict IN ('allow', 'block')"
    ).selectExpr(
        f"{_ascii_lower('host')} AS domain", "coalesce(path, '') AS path", "verdict"
    )
    (max_labels,) = rules.selectExpr(
        "coalesce(max(size(split(domain, '[.]'))), 1)"
    ).first()
    domains = f"array_distinct(transform(sequence(1, {max_labels}), n -> substring_index(host, '.', -n)))"
    rule = (
        "struct(length(domain || path), length(domain), verdict, domain AS host, path)"
    )
    suffixes = materialize(hosts).selectExpr("host", f"explode({domains}) AS domain")
    return (
        salted_join(suffixes, materialize(rules), ["domain"], ["host"], "inner")
        .groupBy("host")
        .agg(
            F.expr(f"sort_array(collect_set({rule}), false) AS rules")
        )  # Bounded by rule count, not page count
    )
