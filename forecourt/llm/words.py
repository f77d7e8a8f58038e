"""Vectorized word tokenization of text batches, using flat NumPy arrays to avoid per-word Python overhead."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN, _MIX_1, _MIX_2 = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


class TokenizedBatch:
    """A batch of texts split on ASCII whitespace, with words indexed consecutively across the batch.

    Text ``t`` contains the words in ``[bounds[t], bounds[t + 1])``. Word ``w`` is
    ``data[starts[w]:ends[w]]``, where ``data`` holds the UTF-8 encoded texts, each followed by a space.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        if isinstance(texts, pa.ChunkedArray):
            texts = texts.combine_chunks()
        padded_texts = pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), b"", b" "
        )
        self.text_starts = np.frombuffer(
            padded_texts.buffers()[1], np.int32, len(texts) + 1
        )
        self.data = np.frombuffer(
            padded_texts.buffers()[2], np.uint8, self.text_starts[-1]
        )
        self.in_word = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        word_boundaries = np.flatnonzero(np.diff(self.in_word, prepend=False))
        self.starts = word_boundaries[0::2]
        self.ends = word_boundaries[1::2]
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text containing each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def ids(self) -> np.ndarray:
        """Dictionary-encoded word IDs, each less than ``len(self)``. They are valid only within this batch."""
        return self._vocabulary.indices.to_numpy().astype(np.int64)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of ``width`` words that fits within a single text."""
        return np.flatnonzero(
            np.arange(width, len(self) + width) <= self.bounds[1:][self.owners]
        )

    def fingerprints(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of each word range ``[start, end)``. Hashes are stable across batches."""
        prefix_sums, inverse_powers = self._polynomial
        return mix64((prefix_sums[end] - prefix_sums[start]) * inverse_powers[start])

    def phrases(self, start: np.ndarray, end: np.ndarray) -> list[bytes]:
        """Return the bytes of each word range ``[start, end)``, with one space after every word."""
        keep_mask = self.in_word.copy()
        keep_mask[self.ends] = True
        normalized = np.where(self.in_word, self.data, np.uint8(0x20))[
            keep_mask
        ].tobytes()
        word_offsets = offsets(self.ends - self.starts + 1)
        return [
            normalized[lo:hi]
            for lo, hi in zip(word_offsets[start].tolist(), word_offsets[end].tolist())
        ]

    def count_bytes(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes of ``data`` selected by ``mask`` for each text."""
        return np.add.reduceat(mask, self.text_starts[:-1], dtype=np.int64)

    @cached_property
    def _vocabulary(self) -> pa.DictionaryArray:
        buffers = [
            None,
            pa.py_buffer(offsets(self.ends - self.starts)),
            pa.py_buffer(self.data[self.in_word]),
        ]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self), buffers
        ).dictionary_encode()

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        distinct_words = self._vocabulary.dictionary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxh3_64_intdigest, distinct_words), np.uint64, len(distinct_words)
        )[self.ids]
        powers = np.full(len(self), GOLDEN).cumprod()
        inverse_powers = np.full(
            len(self), pow(int(GOLDEN), -1, 2**64), np.uint64
        ).cumprod()
        return offsets(hashes * powers), inverse_powers


def offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the prefix sums of ``sizes`` with a leading zero."""
    return np.concatenate([np.zeros(1, sizes.dtype), sizes.cumsum()])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer for 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_1
    values = (values ^ (values >> 27)) * _MIX_2
    return values ^ (values >> 31)


def dense_ids(values: np.ndarray) -> np.ndarray:
    """Dictionary-encode ``values`` as zero-based IDs in order of first appearance."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def pair_ids(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return :func:`dense_ids` for pairs of integers in ``[0, 2**31)``."""
    return dense_ids(first << 32 | second)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask selecting the first row and every row that differs from the previous one."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start
