"""Select the documents most similar to a target corpus using importance resampling.

The method follows Xie et al., "Data Selection for Language Models via Importance Resampling" (2023).
A text is a bag of word n-grams, hashed into buckets. A bucket's *gain* is the log ratio of its
frequency in the target to its frequency in the corpus, and a document's *weight* is the sum of its
n-grams' gains. Taking the highest weights after adding Gumbel noise samples documents without
replacement in proportion to their importance. All three are integer thousandths, so sums are exact.

The corpus is read twice and no text is shuffled. Only one number per bucket is collected to the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from forecourt.llm.batches import Columns, map_batches, sum_batches
from forecourt.llm.documents import (
    DOC_KEY_TYPE,
    doc_key,
    doc_id_from_key,
    join_annotations,
    pack_rows,
)
from forecourt.llm.ngram_table import NormalizedWords
from forecourt.operators.windows import (
    apply_blockwise_window,
    running_sum,
    with_range_blocks,
)
from forecourt.sources.scratch import materialize

# The gains of all buckets are sent to every task, at eight bytes each.
MAX_BUCKETS = 2**22


@dataclass(frozen=True)
class ResamplingOptions:
    """Features are n-grams of one to ``max_words`` words, hashed into buckets with CRC-32.

    The sample size is ``percent`` percent of the documents with at least ``min_words`` words, rounded down.
    """

    max_words: int = 3
    n_buckets: int = 10_000
    min_words: int = 20
    percent: float = 5
    seed: int = 42

    def __post_init__(self):
        if not 1 <= self.n_buckets <= MAX_BUCKETS:
            raise ValueError(f"n_buckets must be from 1 to {MAX_BUCKETS}")


def importance_report(
    docs: DataFrame, target: DataFrame, options: ResamplingOptions = ResamplingOptions()
) -> DataFrame:
    """Return ``(doc_id, n_features, weight, score, rank, n_words)`` per row. ``rank`` is null for unsampled rows.

    ``target`` has a ``text`` column. Words are runs of digits, letters and non-ASCII characters, with A to Z
    lowercased. ``score`` is the weight plus noise that depends only on the seed and ``doc_id``.

    A null or empty text has no features and weight 0, and a very long one is counted in full. Ties go to
    the smaller id; a null id is hashed as an empty string and loses ties. Every row counts towards the
    frequencies, but duplicate rows are sampled as one document and share its rank. An empty target has a
    uniform bucket distribution. Other columns are ignored, and an empty table gives an empty report.
    """
    scored = _score_documents(docs, target, options)
    return scored.join(
        _select_top_documents(scored, options).hint("shuffle_hash"), "doc", "left"
    ).selectExpr(
        f"{doc_id_from_key('doc')} AS doc_id",
        "n_features",
        "weight",
        "score",
        "rank",
        "n_words",
    )


def resample(
    docs: DataFrame, target: DataFrame, options: ResamplingOptions = ResamplingOptions()
) -> DataFrame:
    """Return the rows sampled by :func:`importance_report`, preserving duplicates and all columns."""
    sampled = materialize(
        _select_top_documents(_score_documents(docs, target, options), options).select(
            "doc"
        )
    )
    return join_annotations(pack_rows(docs, doc_key()), sampled, "left_semi").select(
        "row.*"
    )


def bucket_gains(
    docs: DataFrame, target: DataFrame, options: ResamplingOptions = ResamplingOptions()
) -> np.ndarray:
    """Compute each bucket's gain, applying add-one smoothing to both tables so that no gain is infinite."""
    count_batch = partial(_count_buckets, options)
    corpus_counts, target_counts = (
        sum_batches(df.select("text"), count_batch, options.n_buckets) + 1
        for df in (docs, target)
    )
    ratios = (
        target_counts.astype(float)
        * float(corpus_counts.sum())
        / (corpus_counts.astype(float) * float(target_counts.sum()))
    )
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64)


def _count_buckets(options: ResamplingOptions, batch: pa.RecordBatch) -> np.ndarray:
    counts = np.zeros(options.n_buckets, np.int64)
    for _, table in NormalizedWords(batch["text"]).tables(
        options.max_words, options.n_buckets
    ):
        np.add.at(counts, table.buckets, table.counts)
    return counts


def _compute_weights(
    options: ResamplingOptions, gains: np.ndarray, batch: pa.RecordBatch
) -> Columns:
    words, (n_features, weights) = NormalizedWords(batch["text"]), np.zeros(
        (2, len(batch)), np.int64
    )
    for doc_indices, table in words.tables(options.max_words, options.n_buckets):
        n_features += np.bincount(doc_indices, minlength=len(batch))
        np.add.at(weights, doc_indices, gains[table.buckets[table.slots]])
    return {
        "doc": batch["doc"],
        "n_words": words.counts,
        "n_features": n_features,
        "weight": weights,
    }


def _score_documents(
    docs: DataFrame, target: DataFrame, options: ResamplingOptions
) -> DataFrame:
    weighted = map_batches(
        docs.select(doc_key(), "text"),
        partial(_compute_weights, options, bucket_gains(docs, target, options)),
        f"doc {DOC_KEY_TYPE}, n_words bigint, n_features bigint, weight bigint",
    )
    digest = f"sha2('{int(options.seed)}:' || coalesce(string({doc_id_from_key('doc')}), ''), 256)"
    uniform = f"(bigint(conv(left({digest}, 8), 16, 10)) + 0.5D) / {2**32}D"
    return materialize(
        weighted.selectExpr("*", f"weight + floor(-1000 * ln(-ln({uniform}))) AS score")
    )


def _select_top_documents(scored: DataFrame, options: ResamplingOptions) -> DataFrame:
    """Return ``(doc, rank)`` for the sampled documents. The sample grows with the corpus, so ranking is distributed."""
    order_by = ["lowness", "doc"]
    eligible = (
        scored.filter(f"n_words >= {options.min_words}")
        .selectExpr("-score AS lowness", "doc")
        .distinct()
    )
    blocks = with_range_blocks(eligible, *order_by)
    sample_size = int(blocks.count() * options.percent // 100)
    return (
        apply_blockwise_window(blocks, [], order_by, rank=running_sum("1"))
        .filter(f"rank <= {sample_size}")
        .select("doc", "rank")
    )
