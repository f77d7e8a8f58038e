"""Passage-level deduplication using a sparse suffix array.

A word is a duplicate if it lies in a *window* of ``min_words`` words that also occurs earlier, either in
the same document or in one with a smaller id. Words are compared exactly, ignoring the whitespace
between them. The result is equivalent to comparing all windows, but is much cheaper to compute:

1. Select each window's *minimiser*: the n-gram with the lowest hash, where n is a third of the window.
   Identical windows share a minimiser, and only suffixes that start at one are retained.
2. Sort the suffixes by fingerprint. Most differ from both neighbours within the minimiser and so have
   no duplicates. Many match their predecessor over the full range covered by their windows.
3. Fetch the text of the remaining suffixes and sort by it within each minimiser. Compare neighbours
   to find how far each match extends to the right, then extend the matches to the left.

Both sorts use range partitioning that can split runs of identical suffixes. This avoids skew: a passage
that appears in a third of all documents is distributed over as many tasks as any other text.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from forecourt.llm.batches import Columns, map_batches
from forecourt.llm.documents import DOC_KEY_TYPE, doc_key, join_annotations, pack_rows
from forecourt.llm.words import TokenizedBatch, pair_ids, run_starts
from forecourt.operators.skew import salted_join
from forecourt.sources.scratch import keeps_only_result, materialize

MIN_WORDS = 50

# A suffix starts at word ``position``. The windows that selected it cover the word range ``[first, end)``.
_SUFFIX_SCHEMA = f"doc {DOC_KEY_TYPE}, position int, first int, end int"
_SUFFIX_TEXT_SCHEMA = (
    f"doc {DOC_KEY_TYPE}, position int, head bigint, before binary, suffix binary"
)


def repeats_report(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Return ``(doc_id, n_removed_words, n_spans, spans, text)`` for each row, with ``text`` deduplicated.

    ``spans`` lists the duplicates as zero-based word ranges ``[first, end)``. The first occurrence of a
    passage is kept. Null, empty and short texts are returned unchanged, and long texts are not truncated.
    Duplicate rows count as one document, so they are not deduplicated against each other and each produces
    the same output row. Other columns are ignored, and empty input produces an empty report.
    """
    return _remove_repeated_spans(docs.select("doc_id", "text"), min_words).selectExpr(
        "row.doc_id",
        "aggregate(coalesce(spans, array()), 0L, (total, span) -> total + span.end - span.first) AS n_removed_words",
        "coalesce(array_size(spans), 0) AS n_spans",
        "coalesce(spans, array()) AS spans",
        "text",
    )


def remove_repeats(
    docs: DataFrame, min_words: int = MIN_WORDS, length_col: str | None = None
) -> DataFrame:
    """Deduplicate ``text`` as in :func:`repeats_report`, preserving all columns and dropping fully removed texts.

    If the input has a ``length_col`` column, it is updated with the new character count of each modified text.
    """
    updated_columns = {"text": F.col("text")}
    if length_col in docs.columns:
        updated_columns[length_col] = F.when(
            F.isnull("spans"), F.col("row")[length_col]
        ).otherwise(F.length("text"))
    columns = [
        updated_columns.get(name, F.col("row")[name]).alias(name)
        for name in docs.columns
    ]
    return (
        _remove_repeated_spans(docs, min_words)
        .filter("spans IS NULL OR text <> ''")
        .select(columns)
    )


@keeps_only_result
def repeated_spans(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Return ``(doc, spans)`` for documents with duplicate passages. Spans are sorted, disjoint and non-adjacent."""
    texts = docs.select(doc_key(), "text")
    suffixes = materialize(
        map_batches(
            texts,
            partial(_extract_sparse_suffixes, min_words),
            f"{_SUFFIX_SCHEMA}, head bigint, reach bigint",
        )
    )
    candidates = materialize(
        map_batches(
            _sort_suffixes(suffixes, "reach"),
            _compare_neighbours,
            f"{_SUFFIX_SCHEMA}, repeated boolean",
        )
    )

    suffixes_agg = F.expr("collect_set(struct(position, first, end)) AS suffixes")
    unresolved_docs = join_annotations(
        texts,
        materialize(candidates.filter("NOT repeated").groupBy("doc").agg(suffixes_agg)),
    )
    suffix_texts = materialize(
        map_batches(
            unresolved_docs,
            partial(_extract_suffix_text, min_words),
            _SUFFIX_TEXT_SCHEMA,
        )
    )
    extended_matches = materialize(
        map_batches(
            _sort_suffixes(suffix_texts, "suffix"),
            partial(_extend_matches, min_words),
            f"doc {DOC_KEY_TYPE}, first int, end int, open_window binary",
        )
    )

    span_cols = ["doc", "first", "end"]
    return _merge_spans(
        candidates.filter("repeated")
        .select(span_cols)
        .union(extended_matches.filter("open_window IS NULL").select(span_cols))
        .union(
            _find_later_occurrences(
                extended_matches.filter("open_window IS NOT NULL")
            ).select(span_cols)
        )
    )


def _minimiser_width(min_words: int) -> int:
    return max(min_words // 3, 1)


def _sort_suffixes(suffixes: DataFrame, secondary_sort_col: str) -> DataFrame:
    location_cols = ["doc", "position"]
    return suffixes.repartitionByRange("head", *location_cols).sortWithinPartitions(
        "head", secondary_sort_col, *location_cols
    )


def _extract_sparse_suffixes(min_words: int, batch: pa.RecordBatch) -> Columns:
    """Extract the suffixes at minimisers, with fingerprints of the minimiser (``head``) and covered range (``reach``)."""
    words = TokenizedBatch(batch["text"])
    minimiser_width = _minimiser_width(min_words)
    ngram_starts = np.arange(len(words) - minimiser_width + 1)
    ngram_hashes = words.fingerprints(ngram_starts, ngram_starts + minimiser_width)

    # Compute a sliding minimum by doubling. The low 32 bits hold the position, so ties resolve to the leftmost n-gram.
    minima = ngram_hashes >> 32 << 32 | ngram_starts.astype(np.uint64)
    n_covered = 1
    n_ngrams = min_words - minimiser_width + 1
    while step := min(n_covered, n_ngrams - n_covered):
        minima = np.minimum(minima[:-step], minima[step:])
        n_covered = n_covered + step

    window_starts = words.window_starts(min_words)
    minimiser_starts = (minima[window_starts] & 0xFFFFFFFF).astype(np.int64)
    is_first = run_starts(minimiser_starts)
    position = minimiser_starts[is_first]
    first = window_starts[is_first]
    end = window_starts[np.roll(is_first, -1)] + min_words
    doc_idx = words.owners[position]
    doc_start = words.bounds[doc_idx]
    return {
        "doc": batch["doc"].take(doc_idx),
        "position": position - doc_start,
        "first": first - doc_start,
        "end": end - doc_start,
        "head": ngram_hashes[position].view(np.int64),
        "reach": words.fingerprints(first, end).view(np.int64),
    }


def _compare_neighbours(batch: pa.RecordBatch) -> Columns:
    """Drop suffixes that match no neighbour, and flag as ``repeated`` those whose entire covered range is a duplicate.

    The first and last rows are always kept because they have a neighbour in another batch.
    """
    minimiser_hashes = batch["head"].to_numpy()
    range_hashes = batch["reach"].to_numpy()
    is_group_start = run_starts(minimiser_hashes)
    is_candidate = ~(is_group_start & np.roll(is_group_start, -1))
    is_candidate[[0, -1]] = True
    is_repeated = ~run_starts(minimiser_hashes, range_hashes) & run_starts(
        *_corpus_sort_keys(batch)
    )
    candidates = batch.filter(is_candidate)
    return {
        **{name: candidates[name] for name in ("doc", "position", "first", "end")},
        "repeated": is_repeated[is_candidate],
    }


def _extract_suffix_text(min_words: int, batch: pa.RecordBatch) -> Columns:
    """Extract each suffix's text and left context (``before``), limited to the range its windows cover."""
    words = TokenizedBatch(batch["text"])
    doc_idx = pc.list_parent_indices(batch["suffixes"]).to_numpy()
    position, first, end = (
        field.to_numpy() for field in batch["suffixes"].flatten().flatten()
    )
    doc_start = words.bounds[doc_idx]
    return {
        "doc": batch["doc"].take(doc_idx),
        "position": position,
        "head": words.fingerprints(
            doc_start + position, doc_start + position + _minimiser_width(min_words)
        ).view(np.int64),
        "before": words.phrases(doc_start + first, doc_start + position),
        "suffix": words.phrases(doc_start + position, doc_start + end),
    }


def _extend_matches(min_words: int, batch: pa.RecordBatch) -> Columns:
    """Find the span over which each suffix in a sorted batch duplicates an earlier occurrence.

    Suffixes with the batch's first or last minimiser may have earlier matches in another batch.
    Their unmatched windows are also returned, with a digest in ``open_window``.
    """
    words = TokenizedBatch(
        pc.binary_join_element_wise(
            batch["before"], batch["suffix"], pa.scalar(b"", batch["suffix"].type)
        )
    )
    n_left = pc.count_substring(batch["before"], " ").to_numpy()
    starts = words.bounds[:-1] + n_left
    n_right = words.counts - n_left
    lcp = _common_prefix_lengths(words.ids, starts, n_right)
    minimiser_hashes = batch["head"].to_numpy()
    at_boundary = (minimiser_hashes == minimiser_hashes[0]) | (
        minimiser_hashes == minimiser_hashes[-1]
    )
    corpus_rank = np.unique(
        np.column_stack(_corpus_sort_keys(batch)), axis=0, return_inverse=True
    )[1].ravel()

    max_left, max_right, left_context_ids = np.zeros((3, len(batch)), np.int64)
    pending_row_parts, pending_left_parts = [], []
    for left in range(n_left.max() + 1):
        right = min_words - left
        rows = np.flatnonzero((n_left >= left) & (n_right >= right))
        window_ids = pair_ids((lcp < right).cumsum()[rows], left_context_ids[rows])
        min_rank = np.full(len(rows), len(batch))
        np.minimum.at(min_rank, window_ids, corpus_rank[rows])
        is_duplicate = corpus_rank[rows] > min_rank[window_ids]
        duplicate_rows = rows[is_duplicate]
        max_left[duplicate_rows], max_right[duplicate_rows] = left, np.maximum(
            max_right[duplicate_rows], right
        )
        pending_row_parts.append(rows[~is_duplicate & at_boundary[rows]])
        pending_left_parts.append(np.full(len(pending_row_parts[-1]), left))
        left_context_ids = pair_ids(
            left_context_ids, words.ids.take(starts - left - 1, mode="clip")
        )

    matched_rows = np.flatnonzero(max_right)
    pending_rows = np.concatenate(pending_row_parts)
    pending_left = np.concatenate(pending_left_parts)
    pending_starts = starts[pending_rows] - pending_left
    digests = map(
        xxh3_128_digest, words.phrases(pending_starts, pending_starts + min_words)
    )
    rows = np.concatenate([matched_rows, pending_rows])
    position = batch["position"].to_numpy()[rows]
    return {
        "doc": batch["doc"].take(rows),
        "first": position - np.concatenate([max_left[matched_rows], pending_left]),
        "end": position
        + np.concatenate([max_right[matched_rows], min_words - pending_left]),
        "open_window": [*[None] * len(matched_rows), *digests],
    }


def _common_prefix_lengths(
    word_ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the longest common prefix (LCP) length, in words, of each suffix and its predecessor."""
    lcp = np.zeros(len(starts), np.int64)
    rows = np.arange(1, len(starts))
    while len(rows := rows[lcp[rows] < np.minimum(lengths[rows], lengths[rows - 1])]):
        rows = rows[
            word_ids[starts[rows] + lcp[rows]] == word_ids[starts[rows - 1] + lcp[rows]]
        ]
        lcp[rows] += 1
    return lcp


def _corpus_sort_keys(batch: pa.RecordBatch) -> list[np.ndarray]:
    """Return the keys that sort suffixes in corpus order. Suffixes from duplicate rows have identical keys."""
    return [
        column.to_numpy() for column in (*batch["doc"].flatten(), batch["position"])
    ]


def _find_later_occurrences(windows: DataFrame) -> DataFrame:
    earliest_agg = F.expr("min(struct(doc, first)) AS earliest")
    duplicates = materialize(
        windows.groupBy("open_window")
        .agg(earliest_agg, F.expr("count(*) AS n"))
        .filter("n > 1")
    )
    return salted_join(windows, duplicates, ["open_window"], ["doc"], "inner").filter(
        "struct(doc, first) > earliest"
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    window_spec_prefix = (
        "PARTITION BY doc ORDER BY first, end ROWS BETWEEN UNBOUNDED PRECEDING AND"
    )
    return (
        spans.selectExpr(
            "*",
            f"if(first > max(end) OVER ({window_spec_prefix} 1 PRECEDING), 1, 0) AS after_gap",
        )
        .selectExpr(
            "*", "sum(after_gap) OVER (PARTITION BY doc ORDER BY first, end) AS stretch"
        )
        .groupBy("doc", "stretch")
        .agg(F.min("first").alias("first"), F.max("end").alias("end"))
        .groupBy("doc")
        .agg(F.expr("sort_array(collect_list(struct(first, end))) AS spans"))
    )


def _remove_repeated_spans(docs: DataFrame, min_words: int) -> DataFrame:
    """Return ``(row, spans, text)``. Only texts with spans to remove are sent to the Python UDF."""
    annotated = join_annotations(
        pack_rows(docs, doc_key()), repeated_spans(docs, min_words), "left"
    )
    deduplicated_text = F.arrow_udf(_remove_spans, "string")(
        F.expr("if(spans IS NULL, NULL, row.text)"), "spans"
    )
    return annotated.select(
        "row", "spans", F.coalesce(deduplicated_text, "row.text").alias("text")
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Remove each span and its trailing whitespace. A span that ends the text also loses its leading whitespace."""
    cleaned_texts = [None] * len(texts)
    for row in np.flatnonzero(spans.is_valid()).tolist():
        words = TokenizedBatch(texts.slice(row, 1))
        first, end = (field.to_numpy() for field in spans[row].values.flatten())
        byte_offsets = np.append(words.starts, len(words.data) - 1)
        starts, stops = np.append(0, byte_offsets[end]), np.append(
            byte_offsets[first], byte_offsets[-1]
        )
        text = b"".join(words.data[start:stop] for start, stop in zip(starts, stops))
        cleaned_texts[row] = text.rstrip() if end[-1] == len(words) else text
    return pa.array(cleaned_texts, pa.binary()).view(pa.string())
