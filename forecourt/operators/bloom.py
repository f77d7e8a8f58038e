"""DataFrame-based Bloom filters for tracking known URLs and keeping wide rows out of shuffles.

A filter is an array of 64-bit words, sized at three bytes per key. All bits for a key are in a single
word selected by its hash, so building is a grouped bitwise OR and probing is an equi-join. Neither
needs the whole filter on one node. There are no false negatives, and the false positive rate is about
0.1%. Words are stored in shards, so a crawl worker can load part or all of a filter.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.sources.scratch import materialize
from forecourt.sources.sizes import will_be_broadcast

BITS_PER_KEY = 24
# For matching a batch of keys against a much larger table. Gives about three false positives per million rows.
STRICT_BITS_PER_KEY = 128
NUM_HASHES = 8
WORDS_PER_SHARD = 8_192

# Caps a broadcast filter at 256 MB. The false positive rate rises beyond 90 million keys.
MAX_BROADCAST_WORDS = 2**25

# Above this many keys per word, the false positive rate reaches 50% and the filter is not worth a second scan.
MAX_KEYS_PER_WORD = 20


def build_url_filter(urls: DataFrame) -> DataFrame:
    """Build a Bloom filter over the ``url`` column, as rows of ``(first_word, words)``."""
    return _build_filter(urls.select("url"), _required_words(urls.count()))


def probe_url_filter(urls: DataFrame, url_filter: DataFrame) -> DataFrame:
    """Return each distinct ``url`` with a ``maybe_seen`` flag. False means the URL is definitely new."""
    n_words = url_filter.selectExpr("coalesce(sum(size(words)), 1)").first()[0]
    words = url_filter.selectExpr(
        "first_word", "posexplode(words) AS (offset, word)"
    ).selectExpr("first_word + offset AS word_no", "word")
    word_no, mask = _word_and_mask_exprs(["url"], n_words)
    probes = (
        urls.select("url")
        .distinct()
        .selectExpr("url", f"{word_no} AS word_no", f"{mask} AS mask")
    )
    return probes.join(words, "word_no", "left").selectExpr(
        "url", "(word & mask) <=> mask AS maybe_seen"
    )


def bloom_split(
    df: DataFrame, keys: DataFrame, bits_per_key: int = BITS_PER_KEY
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows that may match ``keys`` and rows that definitely do not.

    ``keys`` is read twice and should be a plain scan or materialized. If there are too many keys for a
    selective filter, none is built and every row is treated as a possible match.
    """
    n_keys = keys.count()
    n_words = min(_required_words(n_keys, bits_per_key), MAX_BROADCAST_WORDS)
    if n_keys > MAX_KEYS_PER_WORD * n_words:
        return df, df.filter("false")
    word_no, mask = _word_and_mask_exprs(keys.columns, n_words)
    offset = f"{word_no} % {WORDS_PER_SHARD}"
    join_condition = F.expr(
        f"first_word = {word_no} - {offset} AND (words[int({offset})] & {mask}) = {mask}"
    )
    shards = F.broadcast(_build_filter(keys, n_words))
    return df.join(shards, join_condition, "left_semi"), df.join(
        shards, join_condition, "left_anti"
    )


def bloom_prefilter(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter ``df`` to rows matching ``keys`` without shuffling it. The result may include false positives."""
    return _semi_join(df, keys) if will_be_broadcast(keys) else bloom_split(df, keys)[0]


def bloom_semi_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the exact semi-join of ``df`` with ``keys``. Rows stay in their partitions, even if all match.

    Bloom filter false positives are identified from the key columns alone, and their rows are
    removed in a second pass. Both inputs are read more than once.
    """
    if will_be_broadcast(keys):
        return _semi_join(df, keys)
    candidates, _ = bloom_split(
        df.dropna(subset=keys.columns), keys, STRICT_BITS_PER_KEY
    )
    false_positives = materialize(
        bloom_anti_join(candidates.select(keys.columns).distinct(), keys.distinct())
    )
    if false_positives.isEmpty():
        return candidates
    if will_be_broadcast(false_positives):
        return bloom_anti_join(candidates, false_positives)
    unconfirmed, confirmed = bloom_split(
        candidates, false_positives, STRICT_BITS_PER_KEY
    )
    return confirmed.union(bloom_anti_join(unconfirmed, false_positives))


def bloom_anti_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of ``df`` with no match in ``keys``, preserving column order."""
    return df.join(keys, keys.columns, "left_anti").selectExpr(*df.columns)


def _semi_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    return df.join(keys, keys.columns, "left_semi").selectExpr(*df.columns)


def _required_words(n_keys: int, bits_per_key: int = BITS_PER_KEY) -> int:
    return max(math.ceil(n_keys * bits_per_key / 64), 1)


def _build_filter(keys: DataFrame, n_words: int) -> DataFrame:
    zero_words = keys.sparkSession.range(n_words).selectExpr(
        "id AS word_no", "0L AS mask"
    )
    return (
        zero_words.union(keys.selectExpr(*_word_and_mask_exprs(keys.columns, n_words)))
        .groupBy("word_no")
        .agg(F.expr("bit_or(mask) AS word"))
        .groupBy(F.expr(f"word_no - word_no % {WORDS_PER_SHARD} AS first_word"))
        .agg(F.expr("sort_array(collect_list(struct(word_no, word))).word AS words"))
    )


def _word_and_mask_exprs(key: Sequence[str], n_words: int) -> tuple[str, str]:
    """Build SQL for a key's word index (from one hash) and bit mask (from six-bit slices of a second hash)."""
    columns = ", ".join(key)
    bits = (
        f"shiftleft(1L, int(shiftright(xxhash64({columns}, 1), {6 * i}) & 63))"
        for i in range(NUM_HASHES)
    )
    return f"pmod(xxhash64({columns}), {n_words})", f"({' | '.join(bits)})"
