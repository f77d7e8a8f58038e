"""Near-duplicate edges within *crowds*: candidate groups too large to verify unmatched documents on their text.

In a loosely similar group, such as pages built from one template, many documents share a bucket but few match.
Each text in a crowd is read once. Shingles found in only one known component cannot contribute to an edge, so
only their weight is kept. The rest are packed into blocks of documents, where a shingle that is common in the
block costs one bit per document. These *signatures* are lossless, so they suffice to compute exact similarities.

Pruning still checks each pair, but each check is just one entry of a matrix product within a task.
"""

from __future__ import annotations

from functools import partial
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.batches import Columns, map_batches, map_groups
from forecourt.llm.documents import DOC_KEY_TYPE
from forecourt.llm.probminhash import (
    may_reach_threshold,
    probability_jaccard,
    weighted_shingles,
)
from forecourt.llm.words import offsets
from forecourt.operators.bloom import bloom_prefilter
from forecourt.operators.skew import salted_join, with_group_aggregates
from forecourt.sources.scratch import keeps_only_result, materialize

# Approximate limit on shared shingles per block. Each document counts as at least a thousandth of the limit.
BLOCK_SHINGLES = 200_000

# Number of blocks per *panel*. Each task compares two panels.
PANEL_BLOCKS = 32

# A shingle found in more than one in this many documents of a block is cheaper to store as a bitmap column.
_COMMON_SHINGLE_THRESHOLD = 32
_COLUMN_BATCH_SIZE = 2_048

EDGE_SCHEMA = f"source {DOC_KEY_TYPE}, target {DOC_KEY_TYPE}"

_LENGTH_BUCKET_KEY = ["hub", "shelf"]
_BLOCK_SCHEMA = f"""hub {DOC_KEY_TYPE}, shelf bigint, block bigint, docs array<{DOC_KEY_TYPE}>, probes array<boolean>,
    weights array<bigint>, common array<bigint>, bits binary,
    rare_owners array<int>, rare_shingles array<bigint>, rare_weights array<bigint>"""


class _ShingleBlock(NamedTuple):
    """Sparse matrix: document ``owners[e]`` has normalized weight ``shares[e]`` for ``shingles[columns[e]]``."""

    probes: np.ndarray
    shingles: np.ndarray
    owners: np.ndarray
    columns: np.ndarray
    shares: np.ndarray

    def entries(self, doc_index: int) -> tuple[np.ndarray, np.ndarray]:
        doc_slice = slice(*np.searchsorted(self.owners, [doc_index, doc_index + 1]))
        return self.shingles[self.columns[doc_slice]], self.shares[doc_slice]

    def matrix(self, columns: np.ndarray) -> np.ndarray:
        column_map = np.full(len(self.shingles), len(columns))
        column_map[columns] = np.arange(len(columns))
        dense = np.zeros((len(self.probes), len(columns) + 1))
        dense[self.owners, column_map[self.columns]] = self.shares
        return dense[:, :-1]


@keeps_only_result
def crowd_links(
    members: DataFrame, texts: DataFrame, shingle_words: int, cutoff: float
) -> DataFrame:
    """Return ``(source, target)`` edges that transitively connect each probe document to its matches in its crowd.

    ``members`` has ``(hub, doc, n_shingles, probes, circle)``. ``circle`` identifies a known connected component.
    """
    components = members.groupBy("doc").agg(
        F.expr("any_value(xxhash64(circle)) AS circle")
    )
    member_texts = bloom_prefilter(texts, members.select("doc")).join(
        components.hint("shuffle_hash"), "doc"
    )
    profiles = materialize(
        _find_shared_shingles(member_texts, shingle_words).filter(
            F.col("share") >= cutoff
        )
    )
    candidates = materialize(
        members.join(profiles.drop("shared"), "doc").withColumn(
            "shelf", F.expr("floor(log(1.01, n_shingles))")
        )
    )
    if candidates.filter("probes").isEmpty():
        return members.selectExpr("doc AS source", "doc AS target").filter("false")

    n_blocks = f"least(ceil(sum(greatest(n_shared / {BLOCK_SHINGLES}, 0.001))), count(*)) AS n_blocks"
    bounds = (
        "min(n_shingles) AS fewest",
        "max(weight) AS heaviest",
        "max(share) AS best_share",
    )
    length_buckets = materialize(
        candidates.groupBy(_LENGTH_BUCKET_KEY).agg(*map(F.expr, [n_blocks, *bounds]))
    )
    assignments = salted_join(
        candidates, length_buckets, _LENGTH_BUCKET_KEY, ["doc"], "inner"
    ).selectExpr(
        *_LENGTH_BUCKET_KEY, "pmod(xxhash64(doc), n_blocks) AS block", "doc", "probes"
    )
    blocks = map_groups(
        profiles.join(assignments.hint("shuffle_hash"), "doc"),
        [*_LENGTH_BUCKET_KEY, "block"],
        _pack_block,
        _BLOCK_SCHEMA,
    )
    panels = blocks.withColumn("panel", F.expr(f"block DIV {PANEL_BLOCKS}"))
    cells = panels.join(
        _plan_comparison_cells(candidates, length_buckets, cutoff).hint("shuffle_hash"),
        [*_LENGTH_BUCKET_KEY, "panel"],
    )
    return map_groups(
        cells, ["hub", "cell"], partial(_verify_cell, cutoff), EDGE_SCHEMA
    )


def _find_shared_shingles(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Return each document's ``weight`` and its shingles ``shared`` across components, with their count and ``share``."""

    def explode_shingles(batch: pa.RecordBatch) -> Columns:
        doc_indices, hashes, weights, _ = weighted_shingles(
            batch["text"], shingle_words
        )
        return {
            "doc": batch["doc"].take(doc_indices),
            "circle": batch["circle"].take(doc_indices),
            "shingle": hashes.view(np.int64),
            "weight": weights,
        }

    shingles = materialize(
        map_batches(
            texts,
            explode_shingles,
            f"doc {DOC_KEY_TYPE}, circle bigint, shingle bigint, weight bigint",
        )
    )
    return (
        with_group_aggregates(
            shingles, ["shingle"], ["doc"], "min(circle) <> max(circle) AS is_shared"
        )
        .groupBy("doc")
        .agg(
            F.sum("weight").alias("weight"),
            F.expr("sum(if(is_shared, weight, 0)) / sum(weight) AS share"),
            F.count_if("is_shared").alias("n_shared"),
            F.expr(
                "collect_list(struct(shingle, weight)) FILTER (WHERE is_shared) AS shared"
            ),
        )
    )


def _plan_comparison_cells(
    candidates: DataFrame, length_buckets: DataFrame, cutoff: float
) -> DataFrame:
    """Return ``(hub, cell, shelf, panel, is_probing)`` for both panels of each pair that must be compared.

    A crowd is split into ``length_buckets``. A document can match one in a bucket only if its shared shingles
    can cover enough of the bucket's shortest document, so pages that share only boilerplate are never compared.
    """
    max_target_overlap = F.expr(
        "least(best_share, 1 - greatest(fewest - n_shared, 0) / heaviest)"
    )
    target_buckets = length_buckets.withColumnRenamed("shelf", "target_shelf")
    bucket_pairs = (
        salted_join(
            candidates.filter("probes"), target_buckets, ["hub"], ["doc"], "inner"
        )
        .filter(may_reach_threshold(cutoff, F.col("share"), max_target_overlap))
        .selectExpr(*_LENGTH_BUCKET_KEY, "target_shelf", "n_blocks AS n_target_blocks")
        .distinct()
    )
    return (
        bucket_pairs.join(length_buckets, _LENGTH_BUCKET_KEY)
        .selectExpr(
            "*", f"explode(sequence(0, (n_blocks - 1) DIV {PANEL_BLOCKS})) AS panel"
        )
        .selectExpr(
            "*",
            f"explode(sequence(0, (n_target_blocks - 1) DIV {PANEL_BLOCKS})) AS target_panel",
        )
        .selectExpr(
            "hub",
            "concat_ws(' ', shelf, panel, target_shelf, target_panel) AS cell",
            "stack(2, shelf, panel, true, target_shelf, target_panel, false) AS (shelf, panel, is_probing)",
        )
    )


def _pack_block(docs: pa.Table) -> Columns:
    shared = docs["shared"].combine_chunks()
    doc_indices = pc.list_parent_indices(shared).to_numpy()
    hashes, weights = (field.to_numpy() for field in shared.flatten().flatten())
    shingles, columns, doc_frequencies = np.unique(
        hashes, return_inverse=True, return_counts=True
    )
    is_common = doc_frequencies * _COMMON_SHINGLE_THRESHOLD > len(docs)
    in_bitmap = is_common[columns] & (weights == 1)
    bitmap = np.zeros((len(docs), is_common.sum()), bool)
    bitmap[doc_indices[in_bitmap], (is_common.cumsum() - 1)[columns[in_bitmap]]] = True
    return {
        **{name: docs[name][:1] for name in (*_LENGTH_BUCKET_KEY, "block")},
        "docs": [docs["doc"].to_pylist()],
        "probes": [docs["probes"].to_pylist()],
        "weights": [docs["weight"].to_numpy()],
        "common": [shingles[is_common]],
        "bits": [np.packbits(bitmap).tobytes()],
        "rare_owners": [doc_indices[~in_bitmap].astype(np.int32)],
        "rare_shingles": [hashes[~in_bitmap]],
        "rare_weights": [weights[~in_bitmap]],
    }


def _unpack_block(row: dict) -> _ShingleBlock:
    weights, common, rare_doc_indices, rare_shingles, rare_weights = (
        np.array(row[name], np.int64)
        for name in (
            "weights",
            "common",
            "rare_owners",
            "rare_shingles",
            "rare_weights",
        )
    )
    bitmap = np.unpackbits(
        np.frombuffer(row["bits"], np.uint8), count=len(weights) * len(common)
    )
    bit_rows, bit_cols = bitmap.reshape(len(weights), len(common)).nonzero()
    shingles, inverse = np.unique(
        np.concatenate([common, rare_shingles]), return_inverse=True
    )
    doc_indices = np.concatenate([bit_rows, rare_doc_indices])
    columns = np.concatenate([inverse[bit_cols], inverse[len(common) :]])
    normalized_weights = (
        np.concatenate([np.ones(len(bit_cols)), rare_weights]) / weights[doc_indices]
    )
    order = np.argsort(doc_indices, kind="stable")
    return _ShingleBlock(
        np.array(row["probes"]),
        shingles,
        doc_indices[order],
        columns[order],
        normalized_weights[order],
    )


def _verify_cell(cutoff: float, cell: pa.Table) -> Columns:
    """Verify the probe panel against the target panel, skipping pairs already connected by this cell's edges."""
    rows = cell.to_pylist()
    docs = [doc for row in rows for doc in row["docs"]]
    component = np.unique(
        [tuple(doc.values()) for doc in docs], axis=0, return_inverse=True
    )[1].ravel()
    blocks = list(
        zip(
            offsets(np.array([len(row["docs"]) for row in rows])),
            map(_unpack_block, rows),
        )
    )
    sides = (
        [block for block, row in zip(blocks, rows) if row["is_probing"] == side]
        for side in (True, False)
    )

    sources, targets = [], []
    for (probe_offset, probe_block), (target_offset, target_block) in product(*sides):
        candidate_mask = _find_candidate_pairs(probe_block, target_block, cutoff)
        for probe in np.flatnonzero(candidate_mask.any(axis=1) & probe_block.probes):
            source, (probe_shingles, probe_weights) = (
                probe_offset + probe,
                probe_block.entries(probe),
            )
            candidates = target_offset + np.flatnonzero(candidate_mask[probe])
            while len(
                candidates := candidates[component[candidates] != component[source]]
            ):
                target, candidates = candidates[0], candidates[1:]
                target_shingles, target_weights = target_block.entries(
                    target - target_offset
                )
                _, probe_indices, target_indices = np.intersect1d(
                    probe_shingles,
                    target_shingles,
                    assume_unique=True,
                    return_indices=True,
                )
                if (
                    probability_jaccard(
                        probe_weights[probe_indices], target_weights[target_indices]
                    )
                    >= cutoff
                ):
                    component[component == component[target]] = component[source]
                    sources.append(docs[source])
                    targets.append(docs[target])
    return {"source": sources, "target": targets}


def _find_candidate_pairs(
    probe_block: _ShingleBlock, target_block: _ShingleBlock, cutoff: float
) -> np.ndarray:
    _, probe_cols, target_cols = np.intersect1d(
        probe_block.shingles,
        target_block.shingles,
        assume_unique=True,
        return_indices=True,
    )
    probe_overlap, target_overlap = np.zeros(
        (2, len(probe_block.probes), len(target_block.probes))
    )
    for start in range(0, len(probe_cols), _COLUMN_BATCH_SIZE):
        chunk = slice(start, start + _COLUMN_BATCH_SIZE)
        x = probe_block.matrix(probe_cols[chunk])
        y = target_block.matrix(target_cols[chunk]).T
        probe_overlap += x @ np.sign(y)
        target_overlap += np.sign(x) @ y
    return may_reach_threshold(cutoff, probe_overlap, target_overlap)
