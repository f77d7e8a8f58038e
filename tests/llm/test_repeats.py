"""Tests that sparse suffix array deduplication matches a brute-force comparison of all windows."""

import random

import pytest

from forecourt.llm.queries import repeated_passages
from forecourt.llm.repeats import remove_repeats, repeats_report
from tests.llm import brute_force
from tests.llm.support import collect_by_id, documents, prose
from tests.support import settings, tuples


def assert_equals_brute_force(report, texts, min_words):
    expected = brute_force.remove_repeated_windows(texts, min_words)
    assert {
        doc_id: brute_force.words(row["text"]) for doc_id, row in report.items()
    } == expected
    for doc_id, row in report.items():
        assert row["n_removed_words"] == len(brute_force.words(texts[doc_id])) - len(
            expected[doc_id]
        )
        assert row["n_removed_words"] or row["text"] == texts[doc_id]
    assert any(row["n_spans"] for row in report.values())


def test_sample_documents_match_brute_force(spark, data_dir, sample_texts):
    assert_equals_brute_force(
        collect_by_id(repeated_passages(spark, data_dir)), sample_texts, 50
    )


@pytest.mark.parametrize("min_words, batch_rows", [(9, 7), (12, 10_000)])
def test_handles_minimizer_skew_from_small_vocabulary(
    spark, as_if_large, min_words, batch_rows
):
    rng = random.Random(min_words)
    vocabulary = ["a ", "a\x01 ", "é\n\n"]
    texts = {
        n: "".join(rng.choices(vocabulary, [6, 3, 1], k=rng.randrange(60)))
        for n in range(150)
    }
    with settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows)}
    ):
        report = collect_by_id(
            repeats_report(documents(spark, texts.items()), min_words)
        )
    assert_equals_brute_force(report, texts, min_words)


def test_removes_non_adjacent_50_word_repeat_but_keeps_49_word_repeats(spark):
    passage = prose(50, "passage").split()
    parts = [passage, passage[1:], passage[:-1], passage]
    texts = {n: f"start{n}\n{'  '.join(part)}\tend{n}" for n, part in enumerate(parts)}
    report = collect_by_id(repeats_report(documents(spark, texts.items())))
    assert [report[n]["text"] for n in range(4)] == [
        texts[0],
        texts[1],
        texts[2],
        "start3\nend3",
    ]
    assert report[3]["spans"] == [{"first": 1, "end": 51}]


def test_edge_case_rows(spark):
    text, long_text = prose(60, 1), prose(250_000, 2)
    rows = [(1, None), (2, ""), (3, text), (3, text), (4, text), (None, f"own {text}")]
    rows += [(5, f"{long_text} {long_text}"), (6, "a " * 999)]
    docs = documents(spark, rows).selectExpr("*", "-1L AS n_chars")
    deduped_df = remove_repeats(docs, length_col="n_chars")
    assert deduped_df.dtypes == docs.dtypes
    assert tuples(deduped_df, "doc_id", "text", "n_chars") == [
        (None, "own", 3),
        (1, None, -1),
        (2, "", -1),
        (3, text, -1),
        (3, text, -1),
        (5, long_text, len(long_text)),
        (6, "a", 1),
    ]


def test_empty_table(spark):
    assert tuples(repeats_report(documents(spark, []))) == []
