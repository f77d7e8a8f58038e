"""A sharded word n-gram index, far too large to broadcast, that is built and probed in one shuffle.

Documents are partitioned into *chunks* (the ``lot`` column), and fingerprints into *shards*. A chunk sends each
shard one request row with arrays of its *anchors* (index entries) and *probes* (lookups). The shard responds with
the earliest anchor of every fingerprint that occurs more than once. A probe carries only its fingerprint, and a
chunk sends each at most twice, so even a phrase that fills a third of the corpus does not become a hot key.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from forecourt.llm.batches import Columns, map_groups
from forecourt.llm.words import GOLDEN, TokenizedBatch, offsets, run_starts


class DocumentChunk:
    """A chunk of documents in corpus order, with words numbered consecutively across documents.

    A word is located in the corpus by its document's ``id`` and then its *address*, which is unique across
    all chunks. Addresses skip a number between documents, so words of different documents are never adjacent.
    """

    def __init__(self, rows: pa.Table):
        self.rows = rows.sort_by([("id", "ascending"), ("serial", "ascending")])
        self.number = rows["lot"][0].as_py()
        self.words = TokenizedBatch(self.rows["text"])

    def places(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the document id and the address of the word at each position."""
        doc_indices = self.words.owners[positions]
        return (
            self.rows["id"].to_numpy()[doc_indices],
            (self.number << 32) + positions + doc_indices,
        )


class AnchorHits(NamedTuple):
    """A chunk's anchor matches: each one's position, whether it follows the earliest anchor, and its address offset."""

    positions: np.ndarray
    is_later: np.ndarray
    diagonals: np.ndarray


class AnchorIndex(NamedTuple):
    """An index of n-grams of ``width`` words, keyed within each shard by an ``int`` or a ``bigint``."""

    width: int
    key_type: str
    n_shards: int

    @property
    def question_schema(self) -> str:
        array_type = f"array<{self.key_type}>"
        return f"shard int, lot int, probes {array_type}, keys {array_type}, ids array<bigint>, places array<int>, memo array<int>"

    def ask(
        self,
        chunk: DocumentChunk,
        positions: np.ndarray,
        is_anchor: np.ndarray,
        memo: np.ndarray = np.empty(0),
    ) -> Columns:
        """Build the chunk's shard requests for the n-grams at ascending ``positions``. ``memo`` is echoed back."""
        shards, keys = self._fingerprints(chunk.words, positions)
        order = np.lexsort((~is_anchor, keys, shards))
        is_first = run_starts(shards[order], keys[order])
        is_entry = is_first & is_anchor[order]
        entries = order[is_entry]
        probes = order[(is_first | np.roll(is_first, 1)) & ~is_entry]

        memo_shard = np.full(len(memo), chunk.number % self.n_shards)
        target_shards = np.union1d(shards[order[is_first]], memo_shard)
        ids, addresses = chunk.places(positions[entries])
        return {
            "shard": target_shards,
            "lot": np.full(len(target_shards), chunk.number),
            "probes": _group_into_lists(target_shards, shards[probes], keys[probes]),
            "keys": _group_into_lists(target_shards, shards[entries], keys[entries]),
            "ids": _group_into_lists(target_shards, shards[entries], ids),
            "places": _group_into_lists(
                target_shards, shards[entries], addresses.astype(np.int32)
            ),
            "memo": _group_into_lists(target_shards, memo_shard, memo.astype(np.int32)),
        }

    def answer(self, requests: DataFrame) -> DataFrame:
        """Probe each shard and return its response rows for the chunks, to be read by :meth:`hits`."""
        match_fields = (
            f"keys array<{self.key_type}>, ids array<bigint>, addresses array<bigint>"
        )
        return map_groups(
            requests,
            ["shard"],
            _probe_shard,
            f"shard int, lot int, {match_fields}, memo array<int>",
        )

    def hits(self, chunk: DocumentChunk, responses: pa.Table) -> AnchorHits:
        """Return all n-grams in the chunk that match an anchor in the responses."""
        positions = chunk.words.window_starts(self.width)
        shards, keys = self._fingerprints(chunk.words, positions)
        response_keys = _build_global_keys(
            _repeat_per_element(responses, "shard", "keys"),
            flatten_list_column(responses, "keys"),
        )
        match_indices, anchor_indices = _lookup_values(
            _build_global_keys(shards, keys), response_keys
        )
        ids, addresses = chunk.places(positions[match_indices])
        first_ids = flatten_list_column(responses, "ids")[anchor_indices]
        diagonals = (
            addresses - flatten_list_column(responses, "addresses")[anchor_indices]
        )
        return AnchorHits(
            positions[match_indices],
            (ids > first_ids) | (ids == first_ids) & (diagonals > 0),
            diagonals,
        )

    def _fingerprints(
        self, words: TokenizedBatch, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each n-gram's shard and key. They share no bits, so more shards mean fewer hash collisions."""
        midpoints = starts + self.width // 2
        ends = starts + self.width
        hashes = words.fingerprints(starts, ends)
        if self.key_type == "int":
            shard_hashes = hashes >> 32
            keys = hashes.astype(np.int32)
        else:
            shard_hashes = words.fingerprints(
                starts, midpoints
            ) * GOLDEN + words.fingerprints(midpoints, ends)
            keys = hashes.view(np.int64)
        return (shard_hashes % self.n_shards).astype(np.int32), keys


def flatten_list_column(rows: pa.Table, column: str) -> np.ndarray:
    """Flatten a list column into one NumPy array, in row order."""
    return pc.list_flatten(rows[column]).to_numpy()


def _probe_shard(rows: pa.Table) -> Columns:
    keys = flatten_list_column(rows, "keys")
    ids = flatten_list_column(rows, "ids")
    addresses = (
        _repeat_per_element(rows, "lot", "keys").astype(np.int64) << 32
    ) + flatten_list_column(rows, "places")
    order = np.lexsort((addresses, ids, keys))
    earliest = order[run_starts(keys[order])]

    # Anchors also act as probes, but an anchor that matches only itself is not a hit.
    request_indices, anchors = [], []
    for column in ("keys", "probes"):
        match_indices, key_indices = _lookup_values(
            pc.list_flatten(rows[column]), keys[earliest]
        )
        request_indices.append(
            np.searchsorted(
                offsets(pc.list_value_length(rows[column]).to_numpy()),
                match_indices,
                "right",
            )
            - 1
        )
        anchors.append(earliest[key_indices])
    request_indices, anchors = np.concatenate(request_indices), np.concatenate(anchors)
    hits = np.unique(
        (request_indices << 32 | anchors)[np.bincount(anchors)[anchors] > 1]
    )
    request_indices, anchors = hits >> 32, hits & 0xFFFFFFFF

    output_indices = np.union1d(
        request_indices, np.flatnonzero(pc.list_value_length(rows["memo"]))
    )
    anchor_columns = {"keys": keys, "ids": ids, "addresses": addresses}
    return {
        **{name: rows[name].take(output_indices) for name in ("shard", "lot", "memo")},
        **{
            name: _group_into_lists(output_indices, request_indices, values[anchors])
            for name, values in anchor_columns.items()
        },
    }


def _lookup_values(
    values: np.ndarray | pa.ChunkedArray, value_set: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the ``values`` found in ``value_set``, and their indices in ``value_set``."""
    indices = pc.index_in(values, pa.array(value_set))
    return np.flatnonzero(indices.is_valid()), indices.drop_null().to_numpy()


def _build_global_keys(shards: np.ndarray, keys: np.ndarray) -> np.ndarray:
    return (shards.astype(np.int64) << 32) + keys


def _repeat_per_element(rows: pa.Table, column: str, list_column: str) -> np.ndarray:
    return np.repeat(
        rows[column].to_numpy(), pc.list_value_length(rows[list_column]).to_numpy()
    )


def _group_into_lists(
    groups: np.ndarray, value_groups: np.ndarray, values: np.ndarray
) -> pa.ListArray:
    """Collect ``values`` into one list per group. The values must be sorted by ``value_groups``."""
    return pa.ListArray.from_arrays(
        np.append(np.searchsorted(value_groups, groups), len(values)).astype(np.int32),
        values,
    )
