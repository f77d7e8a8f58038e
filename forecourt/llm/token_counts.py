"""Incremental token counting: update counts after edits without re-encoding the whole document.

A byte-level BPE tokenizer first splits text into pre-tokens, and certain character pairs, such as a
letter and a comma, always form a pre-token boundary. Splitting at those boundaries gives *leaves*, each
a sequence of whole pre-tokens, whose token counts sum to the document's count. Segment trees over the
leaves locate the ones affected by an edit and propagate their new counts to the root. The trees are
stored in a column next to the text for later edits, with a digest of the text and the vocabulary.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from itertools import accumulate, pairwise, zip_longest
from operator import add
from pathlib import Path

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from forecourt.llm.batches import Columns, map_batches

EDITS_TYPE = "array<struct<start: bigint, length: bigint, replacement: string>>"
TREE_TYPE = "struct<chars: array<int>, tokens: array<int>, digest: binary>"
DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

# The pre-tokenization pattern that byte-level BPE vocabularies expect before merging.
PRE_TOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Matches a character that, given the next one, ends a pre-token regardless of the preceding text.
_PRE_TOKEN_END = regex.compile(
    r"\S(?=\s)|\p{L}(?=\P{L})|\p{N}(?=\P{N})|[^\s\p{L}\p{N}'](?=[\p{L}\p{N}])"
)

# Target leaf size in characters. Edits can grow a leaf to twice this size before it is split.
LEAF_CHARS = 300

# The tokenizer's regex engine overflows its stack on much longer runs of a single character class.
_LONG_LEAF_CHARS = 50_000


def count_tokens(
    docs: DataFrame,
    edits_col: str | None = None,
    tree_col: str | None = None,
    vocabulary: str | None = None,
) -> DataFrame:
    """Count the tokens in each document before and after applying its edits.

    Returns ``(doc_id, n_tokens_before, n_edits, reencoded_chars, n_tokens, text, token_tree, reused)``.

    ``edits_col`` names a column of ``EDITS_TYPE``. Edits are applied in order, each to the result of
    the previous one, using zero-based code point offsets. ``tree_col`` names the ``token_tree`` from an
    earlier call; unless that tree is ``reused``, the full text is encoded once before applying edits.
    ``vocabulary`` is the path to a token rank file and defaults to the one in ``$TOKENIZER_DIR``.
    Special token strings are treated as ordinary text.

    Null text is treated as empty and stays null unless edited. Null edits and edits with a null start
    are skipped, a null length is 0, a null replacement is empty, and out-of-range offsets are clamped.
    A tree that is null, or was built for a different text or vocabulary, is rebuilt. Long texts are not
    truncated. Rows are processed independently, so duplicates are preserved and no tie-breaking is needed.
    Other columns are ignored, and empty input gives an empty result.
    """
    if not (vocabulary or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(
            f"pass a vocabulary file, or set TOKENIZER_DIR to the folder that has {DEFAULT_VOCABULARY}"
        )
    rank_file = Path(
        vocabulary or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    ).read_bytes()
    input_df = docs.select(
        F.col("doc_id").cast("bigint"),
        F.make_valid_utf8("text").alias("text"),
        (F.col(edits_col) if edits_col else F.lit(None))
        .cast(EDITS_TYPE)
        .alias("edits"),
        (F.col(tree_col) if tree_col else F.lit(None)).cast(TREE_TYPE).alias("tree"),
    )
    count_fields = "n_tokens_before bigint, n_edits bigint, reencoded_chars bigint, n_tokens bigint"
    schema = f"doc_id bigint, {count_fields}, text string, token_tree {TREE_TYPE}, reused boolean"
    return map_batches(
        input_df, partial(_count, rank_file, xxh3_64_intdigest(rank_file)), schema
    )


class TokenTree:
    """Text split into ``leaves``, with segment trees of their character and token counts in ``chars`` and ``tokens``.

    Node 1 is the root, node ``n`` has children ``2n`` and ``2n + 1``, and the second half of each list
    holds the leaves. Padding leaves are empty. ``vocabulary`` is a hash of the vocabulary used by ``count``.
    """

    def __init__(
        self,
        text: str,
        count: Callable[[str], int],
        saved_tree: dict | None = None,
        vocabulary: int = 0,
    ):
        self._count, self._vocabulary = count, vocabulary
        self.reused = bool(saved_tree) and saved_tree["digest"] == xxh3_128_digest(
            text.encode(), vocabulary
        )
        if self.reused:
            self.chars = saved_tree["chars"]
            self.tokens = saved_tree["tokens"]
            boundaries = accumulate(self.chars[len(self.chars) // 2 :], initial=0)
            self.leaves = [text[start:end] for start, end in pairwise(boundaries)]
        else:
            leaves = list(_split_into_leaves(text, LEAF_CHARS))
            self._plant(leaves, list(map(count, leaves)))

    @property
    def n_tokens(self) -> int:
        return self.tokens[1]

    def save(self) -> dict:
        digest = xxh3_128_digest("".join(self.leaves).encode(), self._vocabulary)
        return {"chars": self.chars, "tokens": self.tokens, "digest": digest}

    def edit(self, start: int, length: int, replacement: str) -> int:
        """Replace ``length`` characters at ``start`` and return the number of characters re-encoded."""
        start = min(max(start, 0), self.chars[1])
        end = min(start + max(length, 0), self.chars[1])
        # Include one unchanged character on each side so that the region's boundaries stay valid.
        first_leaf, offset = self._locate(max(start - 1, 0))
        last_leaf, _ = self._locate(max(min(end, self.chars[1] - 1), 0))
        old_region = "".join(self.leaves[first_leaf : last_leaf + 1])
        region = old_region[: start - offset] + replacement + old_region[end - offset :]

        leaves = list(_split_into_leaves(region, 2 * LEAF_CHARS))
        if len(leaves) <= last_leaf + 1 - first_leaf:
            for leaf_index, leaf in zip_longest(
                range(first_leaf, last_leaf + 1), leaves, fillvalue=""
            ):
                self._set(leaf_index, leaf)
        else:
            leaf_counts = list(zip(self.leaves, self.tokens[len(self.leaves) :]))
            leaf_counts[first_leaf : last_leaf + 1] = [
                (leaf, self._count(leaf))
                for leaf in _split_into_leaves(region, LEAF_CHARS)
            ]
            self._plant(
                [leaf for leaf, _ in leaf_counts if leaf],
                [n for leaf, n in leaf_counts if leaf],
            )
        return len(region)

    def _plant(self, leaves: list[str], token_counts: list[int]) -> None:
        n_padding = (1 << max(len(leaves) - 1, 0).bit_length()) - len(leaves)
        self.leaves = leaves + [""] * n_padding
        self.chars, self.tokens = _subtree_sums(
            list(map(len, self.leaves))
        ), _subtree_sums(token_counts + [0] * n_padding)

    def _locate(self, position: int) -> tuple[int, int]:
        """Return the index and start offset of the leaf containing the character at ``position``."""
        node, offset = 1, 0
        while node < len(self.leaves):
            node *= 2
            if position >= offset + self.chars[node]:
                node, offset = node + 1, offset + self.chars[node]
        return node - len(self.leaves), offset

    def _set(self, leaf_index: int, leaf: str) -> None:
        self.leaves[leaf_index], node = leaf, len(self.leaves) + leaf_index
        char_delta = len(leaf) - self.chars[node]
        token_delta = self._count(leaf) - self.tokens[node]
        while node:
            self.chars[node] += char_delta
            self.tokens[node] += token_delta
            node //= 2


def _split_into_leaves(text: str, n_chars: int) -> Iterator[str]:
    start = 0
    while start < len(text):
        end = (
            match.end()
            if (match := _PRE_TOKEN_END.search(text, start + n_chars - 1))
            else len(text)
        )
        yield text[start:end]
        start = end


def _subtree_sums(level: list[int]) -> list[int]:
    nodes = level
    while len(level) > 1:
        level = list(map(add, level[0::2], level[1::2]))
        nodes = level + nodes
    return [0, *nodes]


@lru_cache(maxsize=1)
def token_counter(rank_file: bytes) -> Callable[[str], int]:
    """Return a function that counts the tokens in a text. It is built once per worker and cached."""
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, rank_file.splitlines())
    }

    @lru_cache
    def get_encoder(pattern: str) -> Callable[[str], list[int]]:
        return tiktoken.Encoding(
            "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        ).encode_ordinary

    def count(text: str) -> int:
        if len(text) < _LONG_LEAF_CHARS:
            return len(get_encoder(PRE_TOKEN_PATTERN)(text))
        return sum(
            len(get_encoder("(?s).+")(pre_token[0]))
            for pre_token in regex.finditer(PRE_TOKEN_PATTERN, text)
        )

    return count


def _count(rank_file: bytes, vocabulary: int, batch: pa.RecordBatch) -> Columns:
    count, results = token_counter(rank_file), []
    for row in batch.to_pylist():
        tree = TokenTree(row["text"] or "", count, row["tree"], vocabulary)
        edits = [
            edit for edit in row["edits"] or [] if edit and edit["start"] is not None
        ]
        results.append(
            {
                "doc_id": row["doc_id"],
                "n_tokens_before": tree.n_tokens,
                "n_edits": len(edits),
                "reencoded_chars": sum(
                    tree.edit(e["start"], e["length"] or 0, e["replacement"] or "")
                    for e in edits
                ),
                "n_tokens": tree.n_tokens,
                "text": "".join(tree.leaves) if edits else row["text"],
                "token_tree": tree.save(),
                "reused": tree.reused,
            }
        )
    return results
