"""Tests for block-anchor substring deduplication against a brute-force reference that tracks every window."""

import random

import pytest

from forecourt.llm import substrings
from forecourt.llm.queries import read_reference_sql, substring_dedup
from forecourt.llm.substrings import remove_substrings, substring_report
from tests.llm import brute_force
from tests.llm.support import collect_by_id, documents, prose
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    run_in_duckdb,
    shuffled_bytes,
    tuples,
)


def assert_equals_brute_force(report, texts, min_words):
    expected = brute_force.remove_repeated_windows(texts, min_words)
    assert report.keys() == texts.keys()
    for doc_id, row in report.items():
        words = brute_force.words(texts[doc_id])
        removed = {
            pos for span in row["spans"] for pos in range(span["first"], span["end"])
        }
        assert (
            brute_force.words(row["text"])
            == expected[doc_id]
            == [w for pos, w in enumerate(words) if pos not in removed]
        )
        assert (row["n_words"], row["n_removed"]) == (len(words), len(removed))
        assert all(span["end"] not in removed for span in row["spans"])


def test_sample_documents_match_reference_sql_with_one_scan_and_no_broadcast(
    spark, data_dir
):
    result_df = substring_dedup(spark, data_dir)
    assert_same_rows(
        result_df.toArrow(), run_in_duckdb(read_reference_sql("kept_words"), data_dir)
    )
    final_plan = get_physical_plan(result_df).partition("== Initial Plan ==")[0]
    assert final_plan.count("FileScan") == 1 and "Broadcast" not in final_plan


@pytest.mark.parametrize("min_words", [1, 2, 7, 20])
def test_matches_brute_force_for_repeats_at_random_offsets(
    spark, as_if_large, monkeypatch, min_words
):
    monkeypatch.setattr(substrings, "LOT_BYTES", 3_000)
    rng = random.Random(min_words)
    source_words = prose(400, "stock").split()
    texts = [" ".join(rng.choices("ab", k=rng.randrange(150))) for _ in range(40)]
    texts += ["x " * 61, "y z " * 40, "p q r s t u v w x y z " * 7]
    for _ in range(150):
        starts = [rng.randrange(380) for _ in range(4)]
        fragments = [
            source_words[start : start + rng.randrange(min_words * 3)]
            for start in starts
        ]
        texts.append(
            " ".join(
                " ".join([*fragment, prose(rng.randrange(2), fragment)])
                for fragment in fragments
            )
        )
    rng.shuffle(texts)
    report = collect_by_id(
        substring_report(documents(spark, enumerate(texts)), min_words)
    )
    assert_equals_brute_force(report, dict(enumerate(texts)), min_words)


def test_detects_repeat_when_block_anchors_first_occur_in_other_documents(spark):
    passage = prose(20, "passage").split()
    partial_matches = [" ".join(passage[start : start + 10]) for start in range(11)]
    copies = [
        f"{prose(offset, offset)} {' '.join(passage)} {prose(3, -offset)}"
        for offset in range(1, 13)
    ]
    texts = dict(enumerate([*partial_matches, *copies, " ".join(passage[:19])]))
    report = collect_by_id(substring_report(documents(spark, texts.items())))
    assert [report[n]["n_removed"] for n in texts] == [0] * 12 + [20] * 11 + [0]


def test_shuffle_size_is_bounded_for_high_frequency_phrase(spark, as_if_large):
    docs = spark.range(0, 300, 1, 4).selectExpr(
        "id AS doc_id", "repeat('again and ', 5000) AS text"
    )
    bytes_before = shuffled_bytes(spark)
    assert tuples(substring_report(docs).filter("text <> ''"), "doc_id", "text") == [
        (0, "again and")
    ]
    assert shuffled_bytes(spark) - bytes_before < 300 * 10_000 // 4


def test_edge_case_rows(spark):
    long_text = prose(200_000, 1)
    passage = prose(20, 2)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, f" {passage}\n"),
        (4, f" {passage}\n"),
        (None, f"last\t{passage} "),
    ]
    rows += [(5, f"a\n\n{passage.replace(' ', '  ')} \tb 🚗"), (6, f"\n{passage}\n")]
    rows += [(7, long_text), (8, f"new {long_text} end")]
    docs = documents(spark, [*rows, (9, f"x {prose(20, 3)}"), (9, f"y {prose(20, 3)}")])
    actual = tuples(substring_report(docs), "doc_id", "n_removed", "text")
    assert actual[:-2] == [
        *[
            (None, 20, "last"),
            (1, 0, None),
            (2, 0, ""),
            (3, 0, " \n"),
            *[(4, 0, f" {passage}\n")] * 2,
        ],
        *[
            (5, 20, "a\n\nb 🚗"),
            (6, 20, ""),
            (7, 0, long_text),
            (8, 200_000, "new end"),
        ],
    ]
    assert [n_removed for _, n_removed, _ in actual[-2:]] == [0, 20]
    deduped_df = remove_substrings(docs)
    assert deduped_df.columns == docs.columns
    assert set(tuples(deduped_df, "doc_id", "text")) == {
        (doc_id, text) for doc_id, _, text in actual if doc_id != 6
    }
    assert deduped_df.count() == len(actual) - 1


def test_empty_table(spark):
    assert tuples(substring_report(documents(spark, []))) == []
