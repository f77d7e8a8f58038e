"""Rule-based quality filtering, with strictness set by the failure rate of each document's host.

Each document's metrics are checked against two *base* rules and three *soft* rules. Each host's
failure rate is shrunk towards the mean across hosts, so that a single bad page does not get a
small site rejected. The smoothed rate determines the verdict, which is joined back to the documents:

- ``trust``: only the base rules apply. On a good site, a high symbol count indicates code or a table.
- ``screen``: documents must also pass the soft rules.
- ``reject``: all documents are dropped, since any that pass the rules most likely do so by chance.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.batches import Columns, map_batches
from forecourt.llm.documents import DOC_KEY_TYPE, doc_key, without
from forecourt.llm.words import TokenizedBatch, pair_ids
from forecourt.operators.skew import salted_join
from forecourt.sources.scratch import materialize

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Each rule is a SQL predicate over the metrics that is true when a document fails the rule.
BASE_RULES = {
    "too_short": "n_words < 50",
    "repetitive": "100 * n_repeat_words > 50 * n_words",
}
SOFT_RULES = {
    "many_symbols": "10 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "odd_word_length": "word_chars NOT BETWEEN 2 * n_words AND 15 * n_words",
}

# Bounds on the prior strength, expressed as a pseudo-count of documents per host.
MIN_PRIOR_DOCS, MAX_PRIOR_DOCS = 2.0, 1_000.0

_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))


@dataclass(frozen=True)
class QualityPolicy:
    """Quality rules and the smoothed failure rate thresholds above which a host is screened or rejected."""

    base_rules: Mapping[str, str] = field(default_factory=BASE_RULES.copy)
    soft_rules: Mapping[str, str] = field(default_factory=SOFT_RULES.copy)
    screen_above: float = 0.1
    reject_above: float = 0.75


def quality_report(
    docs: DataFrame, host_col: str = "source", policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Return ``doc_id``, the metrics, ``base_failed``, ``kept``, ``failed_rules`` and the host verdict for each row.

    The metrics are ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (characters
    in ``#*$%&|<>``), ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and
    ``n_repeat_words`` (words covered by trigrams that occur more than once in the text).

    Null or empty texts score 0 on every metric and fail as too short; long texts are not truncated.
    Rows with a null host are grouped as one host, and a rate equal to a threshold gets the more lenient
    verdict. Duplicate rows each count towards their host and each produce an output row. Other columns
    are ignored, and empty input produces an empty report.
    """
    return _evaluate_quality(docs, host_col, policy).select(
        "doc_id",
        *METRIC_COLUMNS,
        "base_failed",
        "kept",
        "failed_rules",
        "host",
        "host_failure_rate",
        "host_verdict",
    )


def filter_quality(
    docs: DataFrame, host_col: str = "source", policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Return the rows that :func:`quality_report` marks as ``kept``, preserving duplicates and all columns."""
    return without(
        docs,
        materialize(
            _evaluate_quality(docs, host_col, policy).filter("NOT kept").select("doc")
        ),
        host_col,
    )


def classify_hosts(
    rule_results: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Aggregate per-document ``(host_key, failed)`` rows into ``(host_key, host_failure_rate, host_verdict)``."""
    host_stats = materialize(
        rule_results.groupBy("host_key").agg(
            F.count("*").alias("n_docs"), F.count_if("failed").alias("n_failed")
        )
    )
    alpha, beta = fit_beta_prior(host_stats)
    rate = (F.col("n_failed") + alpha) / (F.col("n_docs") + alpha + beta)
    verdict = (
        F.when(rate > policy.reject_above, "reject")
        .when(rate > policy.screen_above, "screen")
        .otherwise("trust")
    )
    return host_stats.select(
        "host_key", rate.alias("host_failure_rate"), verdict.alias("host_verdict")
    )


def fit_beta_prior(host_stats: DataFrame) -> tuple[float, float]:
    """Fit a Beta prior ``(alpha, beta)`` on host failure rates from ``(n_docs, n_failed)`` by the method of moments.

    Hosts are weighted equally so that the largest does not dominate. Sampling variance is subtracted;
    if no variance remains, the hosts are homogeneous and the prior has maximum strength.
    """
    mean, variance, noise = host_stats.selectExpr(
        "coalesce(avg(n_failed / n_docs), 0)",
        "coalesce(var_samp(n_failed / n_docs), 0)",
        "avg(1 / n_docs)",
    ).first()
    strength = MAX_PRIOR_DOCS
    if (
        0 < mean < 1
        and noise < 1
        and (correlation := (variance / (mean * (1 - mean)) - noise) / (1 - noise)) > 0
    ):
        strength = min(max(1 / correlation - 1, MIN_PRIOR_DOCS), MAX_PRIOR_DOCS)
    # Round so that results are reproducible regardless of floating-point summation order.
    return round(mean * strength, 6), round((1 - mean) * strength, 6)


def _evaluate_quality(
    docs: DataFrame, host_col: str, policy: QualityPolicy
) -> DataFrame:
    keyed_docs = docs.select(
        doc_key(host_col),
        F.col("doc_id").cast("bigint"),
        F.col(host_col).cast("string").alias("host"),
        "text",
    )
    metrics_schema = ", ".join(
        f"{name} bigint" for name in (*METRIC_COLUMNS, "n_lines")
    )
    metrics = materialize(
        map_batches(
            keyed_docs,
            _compute_metrics,
            f"doc {DOC_KEY_TYPE}, doc_id bigint, host string, {metrics_schema}",
        )
    )

    def get_failed_rules(rules: Mapping[str, str]):
        rule_names = F.array(
            *(F.when(F.expr(condition), name) for name, condition in rules.items())
        )
        return F.array_compact(rule_names.cast("array<string>"))

    rule_results = metrics.withColumns(
        {
            "host_key": F.struct(
                "host"
            ),  # Wrap in a struct to make the join key null-safe
            "base_failed": F.size(get_failed_rules(policy.base_rules)) > 0,
            "failed_rules": get_failed_rules(
                {**policy.base_rules, **policy.soft_rules}
            ),
        }
    ).withColumn("failed", F.size("failed_rules") > 0)
    keep_expr = "CASE host_verdict WHEN 'trust' THEN NOT base_failed WHEN 'screen' THEN NOT failed ELSE false END"
    return salted_join(
        rule_results, classify_hosts(rule_results, policy), ["host_key"], ["doc"]
    ).withColumn("kept", F.expr(keep_expr))


def _compute_metrics(batch: pa.RecordBatch) -> Columns:
    words = TokenizedBatch(batch["text"])
    texts = batch["text"].cast(pa.binary()).fill_null(b"").to_pylist()
    lines_by_doc = [
        [line for line in text.split(b"\n") if line.strip()] for text in texts
    ]
    return {
        **{name: batch[name] for name in ("doc", "doc_id", "host")},
        "n_words": words.counts,
        "word_chars": words.count_bytes(
            words.in_word & (words.data >> 6 != 0b10)
        ),  # Skip UTF-8 continuation bytes
        "n_symbols": words.count_bytes(_IS_SYMBOL[words.data]),
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_by_doc],
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": [len(lines) for lines in lines_by_doc],
    }


def _count_repeated_words(words: TokenizedBatch) -> np.ndarray:
    starts = words.window_starts(3)
    ngram_ids = words.owners[starts]
    for offset in range(3):
        ngram_ids = pair_ids(ngram_ids, words.ids[starts + offset])
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    is_covered = np.zeros(len(words), bool)
    is_covered[starts[:, None] + np.arange(3)] = True
    return np.bincount(words.owners[is_covered], minlength=len(words.counts))
