"""Tests that each pipeline stage removes the bad data it targets and leaves clean documents unchanged."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from forecourt.sources.scratch import materialize, scratch_path
from tests.llm.support import documents, prose
from tests.support import create_arrow_table, tuples

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
ITEM = prose(20, "item")
PASSAGE = prose(55, "passage")


@pytest.fixture
def folder(tmp_path):
    pq.write_table(
        create_arrow_table("item_id bigint, text string", [(1, ITEM)]),
        tmp_path / "benchmark.parquet",
    )
    pq.write_table(
        create_arrow_table(DOCUMENTS_SCHEMA, []), tmp_path / "documents.parquet"
    )
    return str(tmp_path)


def test_each_stage_produces_expected_documents(spark, folder):
    clean = {n: prose(200, n) for n in range(10)} | {
        10: f"{prose(90, 10)} {PASSAGE}",
        11: prose(100_000, 11),
    }
    dirty = {
        20: None,
        21: "",
        22: "again and again " * 40,
        30: f"{clean[0]} more",
        31: clean[1],
    }
    dirty |= {40: f"{PASSAGE} {prose(90, 40)}", 50: f"{prose(90, 50)} {ITEM}"}
    rows = [(n, text, None if n % 2 else "web") for n, text in (clean | dirty).items()]
    docs = input_df = documents(
        spark, [*rows, rows[2], (None, prose(60, "no id"), "web")]
    )

    ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, folder))
        assert docs.dtypes == input_df.dtypes
        ids_by_stage.append([doc_id for doc_id, in tuples(docs, "doc_id")])
    assert ids_by_stage == [
        [None, *sorted([*clean, 2]), 30, 31, 40, 50],
        [None, *clean, 40, 50],
        [None, *clean, 40, 50],
        [None, *clean, 40],
    ]
    assert dict(tuples(docs.dropna(subset="doc_id"), "doc_id", "text")) == clean | {
        40: prose(90, 40)
    }

    mixed_df = corpus_pipeline.mix_to_weights(spark, docs, folder).filter(
        "source = 'web'"
    )
    assert tuples(mixed_df, "doc_id", "epoch") == [
        (n, e) for n in (None, 0, 2, 4, 6, 8, 10, 40) for e in (1, 2, 3)
    ]


@pytest.mark.parametrize(
    ("name", "ids"),
    [
        ("quality_rules", [None, 3, 3, 4, 4, 5]),
        ("near_duplicates", [None, None, 1, 2, 3, 4, 4, 5]),
        ("repeated_passages", [None, None, 1, 2, 3, 3, 4, 4, 5]),
        ("decontamination", [None, None, 1, 2, 3, 3, 4, 4, 5]),
        ("source_mix", [None, 3, 3, 4, 4, 5]),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, folder, name, ids):
    rows = [
        (None, None),
        (None, prose(60, 0)),
        (1, None),
        (2, ""),
        *[(3, prose(60, 3))] * 2,
    ]
    rows += [(4, prose(60, 4)), (4, prose(60, "same id")), (5, prose(100_000, 5))]
    docs = documents(spark, rows)
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs, folder)
    actual = tuples(result_df, "doc_id", "text")
    assert sorted(result_df.columns) == sorted(docs.columns)
    assert [doc_id for doc_id, _ in actual] == ids and set(actual) <= set(rows)


def test_filtering_out_a_source_does_not_reassign_weights(spark, folder):
    rows = [(n, prose(50, n), None, "abc"[n % 3]) for n in range(90)]
    pq.write_table(
        create_arrow_table(DOCUMENTS_SCHEMA, rows), f"{folder}/documents.parquet"
    )
    filtered_df = spark.read.parquet(f"{folder}/documents.parquet").filter(
        "source <> 'a'"
    )
    mixed_df = corpus_pipeline.mix_to_weights(spark, filtered_df, folder)
    assert tuples(mixed_df.groupBy("source").count()) == [("b", 40), ("c", 20)]


def test_runs_on_empty_corpus_and_cleans_up_intermediate_outputs(spark, folder):
    scratch_dir = Path(scratch_path(spark, "probe").removeprefix("file:")).parent
    existing_paths = set(scratch_dir.iterdir())
    mixed_df = corpus_pipeline.run(spark, folder)
    assert (mixed_df.columns, mixed_df.count()) == (
        ["doc_id", "text", "lang", "source", "n_chars", "epoch"],
        0,
    )
    assert [
        path.name.partition("-")[0]
        for path in set(scratch_dir.iterdir()) - existing_paths
        if path.is_dir()
    ] == ["source_mix"]
