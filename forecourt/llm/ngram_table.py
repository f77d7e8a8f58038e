"""Intern the word n-grams of a batch of texts in NumPy-backed open-addressing hash tables.

A word's key is the xxhash64 of its bytes. A longer n-gram's key is the xxhash64 of the keys of its
prefix and its last word. Its CRC-32 is likewise computed by combining their checksums.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

from forecourt.llm.joined_hashes import combine_crc32, hash_key_pairs

# Maximum n-gram start positions per table, which bounds table size regardless of text length.
WORDS_PER_TABLE = 30_000

# Lowercases ASCII letters and replaces non-alphanumeric ASCII characters with spaces.
_NORMALIZATION_TABLE = re.sub(rb"[^a-z0-9\x80-\xff]", b" ", bytes(range(256)).lower())


class NgramTable:
    """Hash table with one slot per distinct n-gram. ``counts`` and ``buckets`` are indexed by slot.

    Occurrence ``i`` is ``words[first[i] : first[i] + length]`` and maps to ``slots[i]``. Collisions are resolved
    by linear probing and byte comparison, so distinct n-grams with equal keys still get separate slots.
    ``checksum_fn`` maps occurrence indices to CRC-32 values and is evaluated for one occurrence per occupied slot.
    """

    def __init__(
        self,
        words: np.ndarray,
        first: np.ndarray,
        length: int,
        keys: np.ndarray,
        checksum_fn: Callable,
        n_buckets: int,
    ):
        capacity = 1 << (2 * len(keys)).bit_length()
        self.slots = (keys & (capacity - 1)).view(np.int64)
        entries = np.full(capacity, -1)
        pending = np.arange(len(keys))
        while len(pending):
            probed_slots = self.slots[pending]
            free = np.flatnonzero(entries[probed_slots] < 0)
            entries[probed_slots[free]] = pending[free]
            pending = pending[np.flatnonzero(entries[probed_slots] != pending)]
            existing = entries[self.slots[pending]]
            matches = np.flatnonzero(keys[existing] == keys[pending])
            for offset in range(length):
                matches = matches[
                    words[first[existing[matches]] + offset]
                    == words[first[pending[matches]] + offset]
                ]
            pending = np.delete(pending, matches)
            self.slots[pending] = (self.slots[pending] + 1) & (capacity - 1)

        occupied = np.flatnonzero(entries >= 0)
        self.checksums = np.zeros(capacity, np.uint32)
        self.checksums[occupied] = checksum_fn(entries[occupied])
        self.counts, self.buckets = np.bincount(
            self.slots, minlength=capacity
        ), self.checksums % np.uint32(n_buckets)


class NormalizedWords:
    """Texts tokenized into runs of alphanumeric and non-ASCII characters. Word ``w`` belongs to text ``owners[w]``."""

    def __init__(self, texts: pa.Array):
        normalized = [
            text.translate(_NORMALIZATION_TABLE)
            for text in texts.cast(pa.binary()).fill_null(b"").to_pylist()
        ]
        tokens = pc.ascii_split_whitespace(
            pa.array(normalized, pa.binary()).view(pa.string())
        )
        is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
        self.words = tokens.flatten().cast(pa.binary()).filter(is_word)
        self.owners = pc.list_parent_indices(tokens).to_numpy()[is_word]
        self.counts = np.bincount(self.owners, minlength=len(texts))

    def tables(
        self, max_words: int, n_buckets: int
    ) -> Iterator[tuple[np.ndarray, NgramTable]]:
        """Yield ``(text index per occurrence, table)`` pairs covering all n-grams of 1 to ``max_words`` words."""
        for start in range(0, len(self.words), WORDS_PER_TABLE):
            chunk = slice(start, start + WORDS_PER_TABLE + max_words - 1)
            yield from _iter_ngram_tables(
                self.words[chunk],
                np.append(self.owners[chunk], -1),
                max_words,
                n_buckets,
            )


def _iter_ngram_tables(
    tokens: pa.Array, doc_indices: np.ndarray, max_words: int, n_buckets: int
) -> Iterator[tuple]:
    encoded = (
        tokens.dictionary_encode()
    )  # Process each distinct word only once in Python
    vocab = encoded.dictionary.to_numpy(zero_copy_only=False)
    word_ids = encoded.indices.to_numpy()
    words = vocab[word_ids]
    n_bytes = pc.binary_length(tokens).to_numpy()
    word_keys = np.fromiter(map(xxh64_intdigest, vocab), np.uint64, len(vocab))[
        word_ids
    ]
    word_crcs = np.fromiter(map(crc32, vocab), np.int64, len(vocab))
    suffix_crcs = combine_crc32(
        np.full(len(word_crcs), crc32(b" ")),
        word_crcs,
        pc.binary_length(encoded.dictionary).to_numpy(),
    )

    first = np.arange(min(len(tokens), WORDS_PER_TABLE))
    keys = word_keys[first]
    table = NgramTable(
        words, first, 1, keys, lambda indices: word_crcs[word_ids[indices]], n_buckets
    )
    yield doc_indices[first], table
    for length in range(2, max_words + 1):
        valid = np.flatnonzero(doc_indices[first] == doc_indices[first + length - 1])
        first, prefix_crcs = first[valid], table.checksums[table.slots[valid]].astype(
            np.int64
        )
        last = first + length - 1

        def compute_checksums(indices: np.ndarray) -> np.ndarray:
            return combine_crc32(
                prefix_crcs[indices],
                suffix_crcs[word_ids[last[indices]]],
                n_bytes[last[indices]] + 1,
            )

        keys = hash_key_pairs(keys[valid], word_keys[last])
        table = NgramTable(words, first, length, keys, compute_checksums, n_buckets)
        yield doc_indices[first], table
