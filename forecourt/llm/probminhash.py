"""Probability Jaccard similarity and ProbMinHash sketches over weighted text shingles.

The similarity is defined in Moulton and Jiang, "Maximally Consistent Sampling and the Jaccard Index of
Probability Distributions" (2018). It reduces to standard Jaccard similarity when no shingle repeats.
The sketch that estimates it follows Ertl, "ProbMinHash" (2020).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from forecourt.llm.words import GOLDEN, TokenizedBatch, dense_ids, offsets, mix64


class WeightedShingles(NamedTuple):
    """One entry per distinct (text, shingle) pair, ordered by text and weighted by frequency within that text."""

    owners: np.ndarray
    hashes: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray


def weighted_shingles(
    texts: pa.Array | pa.ChunkedArray, width: int
) -> WeightedShingles:
    """Extract lowercase shingles of ``width`` words. A shorter text with at least one word yields one shingle."""
    words = TokenizedBatch(pc.utf8_lower(texts))
    short_text_starts = words.bounds[:-1][(words.counts > 0) & (words.counts < width)]
    starts = np.sort(
        np.concatenate([words.window_starts(width), short_text_starts]), kind="stable"
    )
    doc_idx = words.owners[starts]
    hashes = words.fingerprints(
        starts, np.minimum(starts + width, words.bounds[doc_idx + 1])
    )

    ids = dense_ids(hashes + doc_idx.astype(np.uint64) * GOLDEN)
    is_new = np.diff(np.maximum.accumulate(ids), prepend=-1) > 0
    doc_idx = doc_idx[is_new]
    return WeightedShingles(
        doc_idx,
        hashes[is_new],
        np.bincount(ids),
        offsets(np.bincount(doc_idx, minlength=len(texts))),
    )


def sketch(shingles: WeightedShingles, size: int, seed: int = 0) -> np.ndarray:
    """Compute a ProbMinHash sketch of ``size`` registers per text.

    The probability that two texts collide in a register equals their similarity.

    Each shingle is a Poisson process, seeded by its hash, with its weight as the rate. Every arrival is
    assigned to a random register, which stores the shingle with the earliest arrival. Sampling stops for a
    shingle once its arrival time exceeds the maximum over all registers, which takes one arrival in a long text.
    """
    n_texts = len(shingles.bounds) - 1
    min_arrivals = np.full(n_texts * size, np.inf)
    signatures = np.zeros(n_texts * size, np.uint64)
    doc_idx = shingles.owners
    hashes = mix64(shingles.hashes + np.uint64(seed))
    weights = shingles.weights
    last_arrivals, n_drawn = np.zeros(len(hashes)), 0
    while len(hashes):
        # Short texts have few shingles and need hundreds of arrivals, so grow the number of draws per iteration.
        draws = np.arange(n_drawn, n_drawn + max(n_drawn // 2, 1), dtype=np.uint64)
        random_bits = mix64(hashes + GOLDEN * draws[:, None])
        arrivals = (
            last_arrivals
            - np.log(((random_bits >> 32) + 0.5) / 2**32).cumsum(axis=0) / weights
        )
        registers = doc_idx * size + ((random_bits & 0xFFFFFFFF) * size >> 32).view(
            np.int64
        )
        np.minimum.at(min_arrivals, registers.ravel(), arrivals.ravel())
        is_earliest = arrivals == min_arrivals[registers]
        signatures[registers[is_earliest]] = np.broadcast_to(hashes, is_earliest.shape)[
            is_earliest
        ]

        active = np.flatnonzero(
            arrivals[-1] < min_arrivals.reshape(n_texts, size).max(axis=1)[doc_idx]
        )
        doc_idx = doc_idx[active]
        hashes = hashes[active]
        weights = weights[active]
        last_arrivals = arrivals[-1][active]
        n_drawn += len(draws)
    return signatures.reshape(n_texts, size)


def band_hashes(sketches: np.ndarray, n_bands: int) -> np.ndarray:
    """Return one hash per text and LSH band of consecutive registers. Hashes of different bands never match."""
    register_hashes = mix64(
        sketches + GOLDEN * np.arange(sketches.shape[1], dtype=np.uint64)
    )
    return (
        register_hashes.reshape(len(sketches), n_bands, -1).sum(axis=2).view(np.int64)
    )


def probability_jaccard(x: np.ndarray, y: np.ndarray) -> float:
    """Compute the exact similarity of two texts from their shared shingles' weights, normalised by each text's total."""
    order = np.argsort(x / y)
    x, y = x[order], y[order]
    x_dominant_mass = 1 - x.cumsum()
    y_dominant_mass = 1 - y.sum() + y.cumsum()
    return float((1 / (x_dominant_mass / x + y_dominant_mass / y)).sum())


def may_reach_threshold(threshold: float, x_overlap, y_overlap):
    """Check whether two texts can reach ``threshold``, given the maximum fraction of their weights in shared shingles.

    The upper bound is exact when no shingle repeats. The fractions may be numpy arrays or Spark columns.
    """
    return (x_overlap * y_overlap > 0) & (
        x_overlap * y_overlap
        >= threshold * (x_overlap + y_overlap - x_overlap * y_overlap)
    )
