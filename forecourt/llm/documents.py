"""Document keys, word counting, and helpers for joining results back to documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.operators.bloom import bloom_split

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
DOC_KEY_TYPE = "struct<id: bigint, content: bigint>"

_NULL_ID_SENTINEL = f"{2**63 - 1}L"


def doc_key(*extra_columns: str) -> Column:
    """Build ``doc``, a non-null key that sorts by ``doc_id`` and distinguishes different texts with the same id."""
    non_null_id = F.expr(f"coalesce(bigint(doc_id), {_NULL_ID_SENTINEL})")
    return F.struct(
        non_null_id.alias("id"), F.xxhash64("text", *extra_columns).alias("content")
    ).alias("doc")


def doc_id_from_key(key: str) -> str:
    """Return a SQL expression that extracts the ``doc_id`` from a :func:`doc_key`."""
    return f"nullif({key}.id, {_NULL_ID_SENTINEL})"


def word_count() -> Column:
    """Count the words in ``text``, returning 0 for null."""
    return F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "bigint"
    )


def pack_rows(docs: DataFrame, *keys: Column) -> DataFrame:
    """Select ``keys`` and nest the input columns in the struct ``row`` to avoid name collisions with operators."""
    return docs.select(*keys, F.struct("*").alias("row"))


def join_annotations(
    docs: DataFrame, doc_annotations: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join documents on ``doc`` with narrow, materialized annotations that cover a subset of them.

    A Bloom filter keeps unannotated rows out of the shuffle. Annotations grow with the corpus, so they
    are never broadcast; a shuffle hash join avoids sorting the texts.
    """
    candidates, unmatched = bloom_split(docs, doc_annotations.select("doc"))
    joined = candidates.join(doc_annotations.hint("shuffle_hash"), "doc", how)
    return (
        joined.unionByName(unmatched, allowMissingColumns=True)
        if how in ("left", "left_anti")
        else joined
    )


def without(docs: DataFrame, excluded: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the rows whose :func:`doc_key` is not in the ``doc`` column of ``excluded``."""
    return join_annotations(
        pack_rows(docs, doc_key(*extra_columns)), excluded.select("doc"), "left_anti"
    ).select("row.*")
