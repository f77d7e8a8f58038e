"""Compare the n-gram hash table and importance resampling with brute-force reference implementations."""

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from forecourt.llm import importance, ngram_table
from forecourt.llm.importance import ResamplingOptions, importance_report, resample
from forecourt.llm.joined_hashes import combine_crc32, hash_key_pairs
from forecourt.llm.ngram_table import NormalizedWords
from forecourt.llm.queries import importance_resampling
from tests.llm import brute_force
from tests.llm.support import documents, prose
from tests.support import create_df, tuples

COLUMNS = ("doc_id", "n_features", "weight", "score", "rank")


def create_target_df(spark, *texts):
    return create_df(spark, "item_id bigint, text string", enumerate(texts))


def collect_by_doc_id(report_df):
    return {doc_id: tuple(values) for doc_id, *values in tuples(report_df, *COLUMNS)}


@given(st.lists(st.integers(0, 2**64 - 1), min_size=2, max_size=2))
def test_hash_key_pairs_matches_xxhash64(pair):
    keys = np.array(pair, "<u8")
    assert hash_key_pairs(keys[:1], keys[1:]).tolist() == [
        xxh64_intdigest(keys.tobytes())
    ]


@given(st.binary(), st.binary(), st.sampled_from([1, 1_001]))
def test_combine_crc32_matches_checksum_of_concatenation(left, right, n_repeats):
    args = (
        np.array([value])
        for value in (
            zlib.crc32(left),
            zlib.crc32(right * n_repeats),
            len(right) * n_repeats,
        )
    )
    assert combine_crc32(*args).tolist() == [zlib.crc32(left + right * n_repeats)]


@pytest.mark.parametrize("word_key", [xxh64_intdigest, len, lambda word: 2**64 - 1])
@given(words=st.lists(st.text("abé", min_size=1, max_size=2), min_size=1, max_size=60))
def test_each_distinct_ngram_gets_its_own_slot_despite_hash_collisions(word_key, words):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ngram_table, "xxh64_intdigest", word_key)
        tables = list(NormalizedWords(pa.array([" ".join(words)])).tables(3, 97))
    for length, (_, table) in enumerate(tables, 1):
        ngrams = [
            " ".join(window).encode() for window in brute_force.windows(words, length)
        ]
        assert (
            len(set(table.slots))
            == len(set(zip(ngrams, table.slots)))
            == len(set(ngrams))
        )
        assert list(table.counts[table.slots]) == [
            ngrams.count(ngram) for ngram in ngrams
        ]
        assert list(table.buckets[table.slots]) == [
            zlib.crc32(ngram) % 97 for ngram in ngrams
        ]


@given(st.lists(st.none() | st.text("aZ9É \n_'\0\x7f\xa0🚗", max_size=30), max_size=5))
def test_tables_index_each_ngram_occurrence_once_within_text_boundaries(texts):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ngram_table, "WORDS_PER_TABLE", 4)
        tables = list(NormalizedWords(pa.array(texts, pa.string())).tables(3, 2**31))
    assert Counter(
        pair
        for text_indices, table in tables
        for pair in zip(text_indices, table.buckets[table.slots])
    ) == Counter(
        (text_index, zlib.crc32(" ".join(window).encode()) % 2**31)
        for text_index, text in enumerate(texts)
        for length in (1, 2, 3)
        for window in brute_force.windows(brute_force.tokenize_normalized(text), length)
    )


def test_sample_document_report_matches_brute_force(spark, data_dir, sample_texts):
    report_df = importance_resampling(spark, data_dir)
    target_texts = pq.read_table(f"{data_dir}/benchmark.parquet")["text"].to_pylist()
    assert report_df.dtypes[:5] == [(name, "bigint") for name in COLUMNS]
    assert collect_by_doc_id(report_df) == brute_force.importance_resample(
        sample_texts, target_texts
    )


def test_documents_similar_to_target_are_sampled_and_ranked_across_partitions(
    spark, as_if_large
):
    topic = prose(300, "topic")
    texts = {n: prose(40, n) for n in range(90)} | {
        n: " ".join(topic.split()[n : n + 40]) for n in range(90, 100)
    }
    docs_df = documents(spark, texts.items())
    target_df = create_target_df(spark, *[topic] * 30)
    options = ResamplingOptions(percent=10)
    assert collect_by_doc_id(
        importance_report(docs_df, target_df, options)
    ) == brute_force.importance_resample(texts, [topic] * 30, 10)
    sampled_df = resample(docs_df, target_df, options)
    assert sampled_df.columns == docs_df.columns
    assert tuples(sampled_df, "doc_id") == [(n,) for n in range(90, 100)]


def test_edge_case_texts_and_targets_match_brute_force(spark):
    texts = {
        1: None,
        2: "",
        3: "?! …",
        -4: prose(19, 4),
        5: prose(20, 5),
        6: prose(100_000, 6),
        7: "ÉTÉ, l'ÉTÉ_2",
    }
    docs_df = documents(spark, texts.items())
    for target_texts in ([None, "", texts[7], texts[7]], []):
        report_df = importance_report(
            docs_df,
            create_target_df(spark, *target_texts),
            ResamplingOptions(percent=100),
        )
        assert collect_by_doc_id(report_df) == brute_force.importance_resample(
            texts, target_texts, 100
        )


def test_duplicate_rows_share_a_rank_and_null_ids_are_ranked(spark):
    docs_df = documents(
        spark,
        [(1, prose(30, 1)), (1, prose(30, 1)), (1, prose(30, 2)), (None, prose(30, 3))],
    )
    rows = tuples(
        importance_report(
            docs_df,
            create_target_df(spark, prose(30, 1)),
            ResamplingOptions(percent=100),
        ),
        "rank",
        "doc_id",
    )
    assert len(rows) == 4 and [
        rank for rank, _ in sorted(set(rows), key=lambda row: row[0])
    ] == [1, 2, 3]


def test_score_ties_are_broken_by_ascending_doc_id(spark, monkeypatch):
    monkeypatch.setattr(
        importance, "bucket_gains", lambda *_: np.zeros(10_000, np.int64)
    )
    docs_df = documents(spark, [(n, prose(20, 0)) for n in range(400)])
    rows = tuples(
        importance_report(
            docs_df, create_target_df(spark), ResamplingOptions(percent=100)
        ),
        "rank",
        "score",
        "doc_id",
    )
    sort_keys = [(-score, doc_id) for _, score, doc_id in rows]
    assert (
        sort_keys == sorted(sort_keys) and len({score for score, _ in sort_keys}) < 400
    )


def test_empty_table(spark):
    assert (
        tuples(
            importance_report(
                documents(spark, []), create_target_df(spark, "some words")
            )
        )
        == []
    )
