"""Exact substring deduplication using fixed-size blocks as anchors.

A word is removed if it lies in a *window* of ``min_words`` words that also starts earlier, either in the same
document or in one with a smaller id. Windows are matched against the original input, before any removal.

1. Split each document into non-overlapping *blocks* of half a window. Every window contains a
   complete block, so indexing only the blocks misses no duplicates.
2. Probe that index with every n-gram of the same length as a block.
3. Extend the hits. Hits that are consecutive in both the copy and its source form a *chain*, which is
   already a confirmed duplicate. Other hits, and the ends of chains, are extended left and right to every
   possible full window and compared with the corresponding extensions of their anchors. Extensions are
   grouped by fingerprint, which avoids pairwise comparisons even for a block that occurs a million times.

Chains and extensions are merged into maximal duplicate spans. The texts are shuffled once, into chunks
(the ``lot`` column) that all three passes reuse, and nothing is broadcast or collected.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.anchor_index import (
    AnchorIndex,
    AnchorHits,
    DocumentChunk,
    flatten_list_column,
)
from forecourt.llm.batches import Columns, map_cogroups, map_groups
from forecourt.llm.documents import DOC_KEY_TYPE, doc_key, doc_id_from_key, pack_rows
from forecourt.llm.words import TokenizedBatch, offsets, run_starts
from forecourt.operators.bloom import bloom_split
from forecourt.sources.scratch import materialize

MIN_WORDS = 20

# Target bytes of input text per chunk and per shard of the fingerprint index.
LOT_BYTES = 4 * 2**20
SHARD_BYTES = 48 * 2**20

_DEDUPLICATED_SCHEMA = f"""doc {DOC_KEY_TYPE}, n_rows bigint, n_words bigint, n_removed bigint,
    spans array<struct<first: int, end: int>>, text string"""


def substring_report(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Return ``(doc_id, n_words, n_removed, spans, text)`` for each row, with ``text`` deduplicated.

    ``spans`` lists the maximal duplicates as zero-based word ranges ``[first, end)``. Words are compared
    exactly, ignoring the whitespace between them. Each span is removed with its trailing whitespace, and
    a span that ends the text also loses its leading whitespace.

    Null, empty and short texts are returned unchanged, and long texts are not truncated. Null ids sort
    last, and different texts with the same id are ordered by hash. Duplicate rows count as one document,
    so they are not deduplicated against each other and each produces the same output row. Other columns
    are ignored, and empty input produces an empty report.
    """
    report = _deduplicate_substrings(docs, min_words).withColumn(
        "repeat", F.expr("explode(sequence(1, n_rows))")
    )
    return report.selectExpr(
        f"{doc_id_from_key('doc')} AS doc_id", "n_words", "n_removed", "spans", "text"
    )


def remove_substrings(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Deduplicate ``text`` as in :func:`substring_report`, preserving all columns and dropping fully removed texts."""
    updates = materialize(
        _deduplicate_substrings(docs, min_words)
        .filter("n_removed > 0")
        .select("doc", "text")
    )
    candidates, unchanged = bloom_split(
        pack_rows(docs, doc_key()), updates.select("doc")
    )
    columns = {name: F.col("row")[name] for name in docs.columns} | {
        "text": F.coalesce("text", "row.text")
    }
    deduplicated = candidates.join(updates.hint("merge"), "doc", "left").filter(
        "NOT text <=> ''"
    )
    return unchanged.select("row.*").union(deduplicated.select(*columns.values()))


def _deduplicate_substrings(docs: DataFrame, min_words: int) -> DataFrame:
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    chunks, n_shards = _partition_into_chunks(docs)
    # A 32-bit key is enough for blocks: a hash collision only produces extensions that match nothing.
    blocks = AnchorIndex(math.ceil(min_words / 2), "int", n_shards)
    windows = AnchorIndex(min_words, "bigint", n_shards)

    probes = map_groups(
        chunks, ["lot"], partial(_probe_blocks, blocks), blocks.question_schema
    )
    hits = blocks.answer(probes).repartition(n_shards, "lot")
    extensions = map_cogroups(
        chunks,
        hits,
        ["lot"],
        partial(_extend_hits, blocks, windows),
        windows.question_schema,
    )
    matches = windows.answer(extensions).repartition(n_shards, "lot")
    return map_cogroups(
        chunks,
        matches,
        ["lot"],
        partial(_remove_chunk_repeats, windows),
        _DEDUPLICATED_SCHEMA,
    )


def _partition_into_chunks(docs: DataFrame) -> tuple[DataFrame, int]:
    """Return the distinct documents partitioned by chunk id (``lot``), and the number of shards required.

    Chunk ids increase with ``serial``.
    """
    texts = docs.select(doc_key(), "text")
    doc_stats = texts.groupBy("doc").agg(
        F.count("*").alias("n_rows"), F.max(F.octet_length("text")).alias("n_bytes")
    )
    n_bytes, has_duplicates = doc_stats.selectExpr(
        "coalesce(sum(n_bytes), 0) + 32 * count(*)", "any(n_rows > 1)"
    ).first()
    if has_duplicates:
        texts = texts.groupBy("doc", "text").agg(F.count("*").alias("n_rows"))
    else:
        texts = texts.selectExpr("*", "1L AS n_rows")

    n_shards = max(
        math.ceil(n_bytes / SHARD_BYTES),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    n_chunks = max(math.ceil(n_bytes / LOT_BYTES), 2 * n_shards)
    serial_expr = "shiftrightunsigned(xxhash64(doc), 1)"
    chunks = texts.selectExpr(
        "*",
        "doc.id",
        f"{serial_expr} AS serial",
        f"int({serial_expr} DIV {2**63 // n_chunks + 1}) AS lot",
    )
    return chunks.repartition(n_shards, "lot"), n_shards


def _probe_blocks(blocks: AnchorIndex, rows: pa.Table) -> Columns:
    chunk = DocumentChunk(rows)
    positions = chunk.words.window_starts(blocks.width)
    return blocks.ask(
        chunk, positions, _is_block_start(chunk.words, positions, blocks.width)
    )


def _extend_hits(
    blocks: AnchorIndex, windows: AnchorIndex, rows: pa.Table, answers: pa.Table
) -> Columns:
    """Build index probes for the hit extensions not covered by a chain, and pass the chains through in ``memo``."""
    chunk = DocumentChunk(rows)
    words = chunk.words
    hits = blocks.hits(chunk, answers)
    first, end = _find_hit_chains(words, hits, blocks.width)

    def build_extension_mask(positions: np.ndarray) -> np.ndarray:
        return _range_mask(
            len(words), np.maximum(positions - blocks.width + 1, 0), positions + 1
        )

    anchor_mask = build_extension_mask(
        hits.positions[_is_block_start(words, hits.positions, blocks.width)]
    )
    probe_mask = build_extension_mask(hits.positions[hits.is_later])
    is_unresolved = (anchor_mask | probe_mask) & ~_range_mask(
        len(words), first, end - windows.width + 1
    )
    starts = words.window_starts(windows.width)
    starts = starts[is_unresolved[starts]]
    return windows.ask(
        chunk, starts, anchor_mask[starts], np.column_stack([first, end]).ravel()
    )


def _remove_chunk_repeats(
    windows: AnchorIndex, rows: pa.Table, answers: pa.Table
) -> Columns:
    chunk = DocumentChunk(rows)
    words = chunk.words
    hits = windows.hits(chunk, answers)
    match_starts = hits.positions[hits.is_later]
    chains = flatten_list_column(answers, "memo").reshape(-1, 2)
    is_duplicate = _range_mask(
        len(words), match_starts, match_starts + windows.width
    ) | _range_mask(len(words), *chains.T)

    removed_idx = np.flatnonzero(is_duplicate)
    is_span_start = run_starts(
        removed_idx - np.arange(len(removed_idx)), words.owners[removed_idx]
    )
    first = removed_idx[is_span_start]
    end = removed_idx[np.roll(is_span_start, -1)] + 1
    doc_idx = words.owners[first]
    relative_bounds = [
        (bound - words.bounds[doc_idx]).astype(np.int32) for bound in (first, end)
    ]
    return {
        "doc": chunk.rows["doc"],
        "n_rows": chunk.rows["n_rows"],
        "n_words": words.counts,
        "n_removed": np.bincount(words.owners[removed_idx], minlength=len(rows)),
        "spans": pa.ListArray.from_arrays(
            offsets(np.bincount(doc_idx, minlength=len(rows))).astype(np.int32),
            pa.StructArray.from_arrays(relative_bounds, ["first", "end"]),
        ),
        "text": pc.if_else(
            chunk.rows["text"].is_valid(), _remove_spans(words, first, end), None
        ),
    }


def _is_block_start(
    words: TokenizedBatch, positions: np.ndarray, width: int
) -> np.ndarray:
    return (positions - words.bounds[words.owners[positions]]) % width == 0


def _find_hit_chains(
    words: TokenizedBatch, hits: AnchorHits, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word range of each run of two or more hits whose anchors are adjacent blocks of an earlier text."""
    positions = hits.positions[hits.is_later]
    diagonals = hits.diagonals[hits.is_later]
    order = np.argsort(diagonals, kind="stable")
    positions = positions[order]
    diagonals = diagonals[order]
    is_chain_start = run_starts(
        diagonals,
        positions - width * np.arange(len(positions)),
        words.owners[positions],
    )
    first = positions[is_chain_start]
    end = positions[np.roll(is_chain_start, -1)] + width
    return first[end - first > width], end[end - first > width]


def _range_mask(size: int, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Return a boolean mask of length ``size`` that is true inside any of the ranges ``[first, end)``."""
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, first, 1)
    np.add.at(deltas, end, -1)
    return deltas.cumsum(dtype=np.int32)[:-1] > 0


def _remove_spans(
    words: TokenizedBatch, first: np.ndarray, end: np.ndarray
) -> pa.Array:
    doc_idx = words.owners[first]
    at_text_end = end == words.bounds[doc_idx + 1]
    text_ends = words.text_starts[1:] - 1
    prev_word_ends = np.where(
        first > words.bounds[doc_idx], words.ends[first - 1], words.text_starts[doc_idx]
    )
    keep_mask = ~_range_mask(
        len(words.data),
        np.where(at_text_end, prev_word_ends, words.starts[first]),
        np.where(at_text_end, text_ends[doc_idx], words.starts.take(end, mode="clip")),
    )
    keep_mask[text_ends] = False
    byte_offsets = offsets(words.count_bytes(keep_mask)).astype(np.int32)
    return pa.Array.from_buffers(
        pa.string(),
        len(text_ends),
        [None, *map(pa.py_buffer, (byte_offsets, words.data[keep_mask]))],
    )
