"""Test that annotations join to the correct documents with and without Bloom filter pre-filtering."""

import pytest

from forecourt.llm.documents import doc_key, join_annotations, without
from forecourt.operators import bloom
from tests.llm.support import documents
from tests.support import tuples


@pytest.mark.parametrize("keys_per_word", [bloom.MAX_KEYS_PER_WORD, 0])
def test_annotations_join_only_to_matching_documents(
    spark, as_if_large, monkeypatch, keys_per_word
):
    monkeypatch.setattr(bloom, "MAX_KEYS_PER_WORD", keys_per_word)
    docs_df = documents(
        spark, [(None, "a"), (None, "b"), (1, "a"), (1, "a"), (1, "b"), (2, None)]
    )
    annotations_df = (
        docs_df.filter("text = 'a'")
        .select(doc_key())
        .distinct()
        .selectExpr("doc", "true AS noted")
    )
    joined_df = join_annotations(
        docs_df.select(doc_key(), "doc_id"), annotations_df, "left"
    )
    assert tuples(joined_df, "doc_id", "noted") == [
        (None, None),
        (None, True),
        (1, None),
        (1, True),
        (1, True),
        (2, None),
    ]
    assert tuples(without(docs_df, annotations_df), "doc_id", "text") == [
        (None, "b"),
        (1, "b"),
        (2, None),
    ]
