"""Cluster near-duplicate documents with ProbMinHash.

Two documents *match* if the probability Jaccard similarity of their weighted word shingles reaches
the threshold. Matches are the edges of a graph whose connected components are the duplicate clusters.
Sketches only generate candidates; every edge is verified on the full texts.

1. Exact duplicates are reduced to one representative each.
2. Documents whose sketches agree in an LSH band share a bucket. The best-connected document in
   a bucket is its *hub*, and all buckets with the same hub form a *candidate group*.
3. Each document is verified against its hubs. This resolves a group of close duplicates of any size
   in linear time.
4. A document that does not match its hub may still match another group member, so it is verified
   against all of them: on the texts in small groups, and on narrow signatures in large groups.

Verification runs in grid cells of bounded size and returns only the edges needed to preserve
connectivity, so no task or table ever holds all pairs of a large group.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from forecourt.llm.batches import Columns, map_batches, map_groups
from forecourt.llm.crowds import EDGE_SCHEMA, crowd_links
from forecourt.llm.documents import DOC_KEY_TYPE, doc_key, doc_id_from_key, pack_rows
from forecourt.llm.probminhash import (
    band_hashes,
    may_reach_threshold,
    probability_jaccard,
    sketch,
    weighted_shingles,
)
from forecourt.llm.words import dense_ids
from forecourt.operators.bloom import bloom_split, bloom_prefilter
from forecourt.operators.graphs import connected_components
from forecourt.operators.skew import salted_join, with_group_aggregates
from forecourt.sources.scratch import keeps_only_result, materialize

# Approximate maximum number of shingles on each side of a verification cell.
CELL_SHINGLES = 200_000

# A candidate group is large if it reaches this document count or its texts exceed this number of grid rows.
LARGE_GROUP_THRESHOLD = 200
LARGE_GROUP_ROWS = 4


@dataclass(frozen=True)
class SimilarityOptions:
    """Similarity threshold and sketch parameters.

    With the defaults, a pair exactly at the threshold shares no bucket with a probability of about 3e-6.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    n_bands: int = 32
    band_width: int = 5
    seed: int = 0

    @property
    def cutoff(self) -> float:
        """The threshold minus a floating-point tolerance, so that pairs exactly at the threshold match."""
        return self.threshold - 1e-9


def near_duplicate_report(
    docs: DataFrame, similarity: SimilarityOptions = SimilarityOptions()
) -> DataFrame:
    """Return ``(doc_id, class_id, class_size, kept)`` for each input row.

    ``class_id`` is the smallest document id in the cluster, and that document is marked ``kept``. Case and
    spacing are ignored. Null or empty texts form singleton clusters. A text shorter than a shingle only
    matches texts with the same words, and long texts are compared in full. Duplicate rows count as one
    document and each produce the same output row. Other columns are ignored, and empty input
    produces an empty report.
    """
    return (
        docs.select(doc_key(), "doc_id")
        .join(duplicate_classes(docs, similarity), "doc", "left")
        .selectExpr(
            "doc_id",
            f"{doc_id_from_key('coalesce(class, doc)')} AS class_id",
            "coalesce(class_size, 1) AS class_size",
            "coalesce(class, doc) = doc AS kept",
        )
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityOptions = SimilarityOptions()
) -> DataFrame:
    """Keep one row per cluster of :func:`near_duplicate_report`, preserving all columns.

    Rows with the same document key are also deduplicated, with a deterministic tie-break on the other columns.
    """
    keys_to_drop = (
        duplicate_classes(docs, similarity).filter("doc <> class").select("doc")
    )
    repeated_keys = docs.groupBy(doc_key()).count().filter("count > 1").select("doc")
    candidates, passthrough = bloom_split(
        pack_rows(docs, doc_key()), materialize(keys_to_drop.union(repeated_keys))
    )
    tie_break_cols = [F.col("row")[name] for name in docs.columns if name != "text"]
    deduplicated = (
        candidates.join(keys_to_drop.hint("shuffle_hash"), "doc", "left_anti")
        .withColumn("tie_break", F.to_json(F.struct(*tie_break_cols)))
        .selectExpr(
            "row", "row_number() OVER (PARTITION BY doc ORDER BY tie_break) AS repeat"
        )
        .filter("repeat = 1")
    )
    return passthrough.select("row.*").union(deduplicated.select("row.*"))


@keeps_only_result
def duplicate_classes(
    docs: DataFrame, similarity: SimilarityOptions = SimilarityOptions()
) -> DataFrame:
    """Return ``(doc, class, class_size)`` for documents in clusters with more than one member."""
    texts = docs.select(doc_key(), F.make_valid_utf8("text").alias("text"))
    sketch_schema = (
        f"doc {DOC_KEY_TYPE}, digest binary, n_shingles bigint, buckets array<bigint>"
    )
    sketches = materialize(
        map_batches(texts, partial(_sketch_batch, similarity), sketch_schema).filter(
            "n_shingles > 0"
        )
    )
    representatives = materialize(
        sketches.groupBy("digest").agg(
            F.min("doc").alias("doc"),
            F.count("*").alias("n_rows"),
            *(F.any_value(name).alias(name) for name in ("n_shingles", "buckets")),
        )
    )
    duplicate_digests = representatives.filter("n_rows > 1").selectExpr(
        "digest", "doc AS original"
    )
    exact_duplicates = salted_join(
        sketches.select("digest", "doc"),
        duplicate_digests,
        ["digest"],
        ["doc"],
        "inner",
    )

    neighbours = _neighbourhoods(representatives)
    candidate_texts = materialize(
        bloom_prefilter(texts, neighbours.select("doc"))
    ).dropDuplicates(["doc"])
    hub_groups = neighbours.selectExpr(
        "hub", "doc", "n_shingles", "doc = hub AS probes"
    )
    hub_links = _verify_candidates(hub_groups, candidate_texts, similarity)
    unresolved = _unsettled(neighbours, hub_links)
    small_groups = unresolved.filter("NOT crowded").selectExpr(
        "hub", "doc", "n_shingles", "probes"
    )
    edges = hub_links.union(
        _verify_candidates(small_groups, candidate_texts, similarity)
    )
    if not (large_groups := unresolved.filter("crowded")).isEmpty():
        edges = edges.union(
            crowd_links(
                large_groups,
                candidate_texts,
                similarity.shingle_words,
                similarity.cutoff,
            )
        )
    return _assign_duplicate_classes(
        edges.union(
            exact_duplicates.filter("doc <> original").select("original", "doc")
        )
    )


def _sketch_batch(similarity: SimilarityOptions, batch: pa.RecordBatch) -> Columns:
    shingles = weighted_shingles(batch["text"], similarity.shingle_words)
    registers = sketch(
        shingles, similarity.n_bands * similarity.band_width, similarity.seed
    )
    return {
        "doc": batch["doc"],
        "digest": [
            xxh3_128_digest(text)
            for text in batch["text"].cast(pa.binary()).fill_null(b"").to_pylist()
        ],
        "n_shingles": np.diff(shingles.bounds),
        "buckets": list(band_hashes(registers, similarity.n_bands)),
    }


@keeps_only_result
def _neighbourhoods(sketches: DataFrame) -> DataFrame:
    """Return ``(hub, doc, n_shingles)`` per group member, including hubs. Documents sharing a bucket share a group."""
    banded = sketches.selectExpr("explode(buckets) AS bucket", "doc", "n_shingles")
    shared_buckets = materialize(banded.groupBy("bucket").count().filter("count > 1"))
    banded = materialize(bloom_prefilter(banded, shared_buckets.select("bucket")))
    members = materialize(
        salted_join(banded, shared_buckets, ["bucket"], ["doc"], "inner").selectExpr(
            "bucket",
            "doc",
            "n_shingles",
            "sum(count - 1) OVER (PARTITION BY doc) AS n_mates",
        )
    )
    with_hubs = with_group_aggregates(
        members, ["bucket"], ["doc"], "min(struct(-n_mates, doc)).doc AS hub"
    )
    return with_hubs.select("hub", "doc", "n_shingles").distinct()


@keeps_only_result
def _unsettled(neighbours: DataFrame, hub_links: DataFrame) -> DataFrame:
    """Return the members of groups that need further verification. ``probes`` flags those with no edge to the hub.

    Documents with the same ``circle`` are connected to the same hub, so an edge between them would be redundant.
    """
    edges = hub_links.selectExpr(
        "source AS hub", "target AS doc", "source AS linked_hub"
    ).distinct()
    members = materialize(
        neighbours.filter("doc <> hub")
        .join(edges, ["hub", "doc"], "left")
        .selectExpr(
            "hub",
            "doc",
            "n_shingles",
            "linked_hub IS NULL AS probes",
            "coalesce(min(linked_hub) OVER (PARTITION BY doc), doc) AS circle",
        )
    )
    is_large = f"count(*) >= {LARGE_GROUP_THRESHOLD} OR least(count(*), sum(n_shingles) / {CELL_SHINGLES}) > {LARGE_GROUP_ROWS}"
    agg_exprs = (
        "any(probes) AND min(circle) <> max(circle) AS divided",
        f"{is_large} AS crowded",
    )
    return with_group_aggregates(
        members, ["hub"], ["doc"], *agg_exprs, having="divided"
    )


def _verify_candidates(
    members: DataFrame, texts: DataFrame, similarity: SimilarityOptions
) -> DataFrame:
    """Return verified ``(source, target)`` edges from documents flagged in ``probes`` to others with the same ``hub``.

    Each group is partitioned into a grid of cells. Probes are hashed to rows and all documents
    to columns, so each probe-document pair is assigned to exactly one cell.
    """
    # A small probe side is cheap to replicate, so split its group into narrower columns.
    probe_shingles = "sum(if(probes, n_shingles, 0))"
    column_width = (
        f"least(greatest({probe_shingles}, {CELL_SHINGLES // 8}), {CELL_SHINGLES})"
    )
    grid_exprs = (
        f"least(ceil({probe_shingles} / {CELL_SHINGLES}), count_if(probes)) AS n_rows",
        f"least(ceil(sum(n_shingles) / {column_width}), count(*)) AS n_columns",
        "count(*) AS n_docs",
    )
    positions = with_group_aggregates(
        members, ["hub"], ["doc"], *grid_exprs, having="n_rows > 0 AND n_docs > 1"
    ).selectExpr(
        "*",
        "pmod(xxhash64(doc, 0), n_rows) AS own_row",
        "pmod(xxhash64(doc, 1), n_columns) AS own_column",
    )
    column_cells = (
        "transform(sequence(0, n_rows - 1), row -> row * n_columns + own_column)"
    )
    row_cells = "if(probes, sequence(own_row * n_columns, (own_row + 1) * n_columns - 1), array())"
    cells = (
        texts.join(positions.hint("shuffle_hash"), "doc")
        .selectExpr("*", f"explode(array_union({column_cells}, {row_cells})) AS cell")
        .selectExpr(
            "hub",
            "cell",
            "doc",
            "text",
            "probes AND cell DIV n_columns = own_row AS probes",
            "cell % n_columns = own_column AS is_probed",
        )
    )
    return materialize(
        map_groups(
            cells, ["hub", "cell"], partial(_verify_cell, similarity), EDGE_SCHEMA
        )
    )


def _verify_cell(similarity: SimilarityOptions, cell: pa.Table) -> Columns:
    """Verify the candidate pairs in one cell, skipping pairs that are already in the same component."""
    doc_indices, hashes, weights, offsets = weighted_shingles(
        cell["text"], similarity.shingle_words
    )
    shingle_ids = dense_ids(hashes)
    norm_weights = weights / np.bincount(doc_indices, weights)[doc_indices]
    is_probed = cell["is_probed"].to_numpy()
    component = np.arange(len(cell))
    sources = []
    targets = []

    for probe in np.flatnonzero(cell["probes"].to_numpy()).tolist():
        probe_slice = slice(offsets[probe], offsets[probe + 1])
        probe_weights = np.bincount(
            shingle_ids[probe_slice], norm_weights[probe_slice], shingle_ids.max() + 1
        )[shingle_ids]
        probe_overlap = np.add.reduceat(probe_weights, offsets[:-1])
        other_overlap = np.add.reduceat(
            norm_weights * (probe_weights > 0), offsets[:-1]
        )
        is_candidate = (
            is_probed
            & (component != component[probe])
            & may_reach_threshold(similarity.cutoff, probe_overlap, other_overlap)
        )
        for other in np.flatnonzero(is_candidate).tolist():
            if component[other] == component[probe]:
                continue
            shared_indices = offsets[other] + np.flatnonzero(
                probe_weights[offsets[other] : offsets[other + 1]]
            )
            if (
                probability_jaccard(
                    probe_weights[shared_indices], norm_weights[shared_indices]
                )
                >= similarity.cutoff
            ):
                component[component == component[other]] = component[probe]
                sources.append(probe)
                targets.append(other)
    return {
        "source": cell["doc"].take(np.array(sources, np.int64)),
        "target": cell["doc"].take(np.array(targets, np.int64)),
    }


def _assign_duplicate_classes(edges: DataFrame) -> DataFrame:
    components = connected_components(
        edges.selectExpr("to_json(source) AS source", "to_json(target) AS target")
    )
    members = components.select(
        F.from_json("node", DOC_KEY_TYPE).alias("doc"), "component"
    )
    agg_exprs = "min(doc) AS class", "count(*) AS class_size"
    return with_group_aggregates(members, ["component"], ["doc"], *agg_exprs).drop(
        "component"
    )
