"""Tests that results stay correct when tasks fail partway through and are retried.

The shared Spark session never retries tasks, so these tests run in a separate process with retries enabled.
"""

from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context
from pathlib import Path
from time import monotonic, sleep

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext

import corpus_pipeline
from forecourt.llm.clustering import ClusteringOptions, cluster_report
from forecourt.llm.importance import importance_report
from forecourt.llm.substrings import substring_report
from forecourt.llm.warc import read_archives, resolve_revisits, write_archives
from forecourt.session import build_session
from forecourt.sources.scratch import materialize
from tests.llm import brute_force
from tests.llm.support import prose
from tests.support import at, create_df, tuples


@pytest.fixture(scope="module")
def with_retries():
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        yield lambda job, *arguments: pool.submit(run_job, job, *arguments).result()


def run_job(job, *arguments):
    spark = build_session(
        {
            "spark.master": "local[4,2]",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "10",
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    spark.sparkContext.setLogLevel("OFF")
    return job(spark, *arguments)


def fail_first_task_attempt(rows, before_failure=lambda: None):
    """Return the same rows, but fail the first attempt of each task that reads them after it has emitted them."""

    def inject_failure(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            before_failure()
            raise InterruptedError("stopped by the test")

    return materialize(rows.coalesce(1)).mapInArrow(inject_failure, rows.schema)


def filter_documents(spark, rows, folder):
    docs = create_df(spark, "doc_id bigint, text string, source string", rows)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, fail_first_task_attempt(docs), folder)
    return tuples(materialize(docs), "doc_id", "text", "epoch")


def archive_pages(spark, rows, folder):
    def wait_for_uncommitted_file():
        deadline = monotonic() + 3
        while not any(Path(folder).glob("*.open")) and monotonic() < deadline:
            sleep(0.05)

    pages = create_df(spark, "page_id bigint, url string, html string", rows)
    write_archives(
        fail_first_task_attempt(pages, wait_for_uncommitted_file), folder, at()
    )
    return tuples(
        resolve_revisits(read_archives(spark, folder)), "page_id", "refers_to", "error"
    )


def weigh_cut_and_cluster(spark, texts, vectors):
    docs = create_df(spark, "doc_id bigint, text string", texts.items())
    embeddings = fail_first_task_attempt(
        create_df(spark, "vec_id bigint, embedding array<double>", vectors.items())
    )
    return (
        tuples(
            importance_report(
                fail_first_task_attempt(docs),
                fail_first_task_attempt(docs.filter("doc_id = 0")),
            ).drop("n_words")
        ),
        tuples(substring_report(fail_first_task_attempt(docs)), "doc_id", "text"),
        tuples(
            cluster_report(embeddings, ClusteringOptions(dimensions=2)).drop(
                "n_verified"
            )
        ),
    )


def test_retries_do_not_double_count_features_windows_or_vectors(with_retries):
    texts = {n: f"{prose(n, n)} {prose(30, n % 3)}" for n in range(40)}
    vectors = {n: [n % 7 / 3, n % 5 / 4] for n in range(40)}
    importance_rows, substring_rows, cluster_rows = with_retries(
        weigh_cut_and_cluster, texts, vectors
    )
    assert {
        n: tuple(rest) for n, *rest in importance_rows
    } == brute_force.importance_resample(texts, [texts[0]])
    assert {
        n: brute_force.words(text) for n, text in substring_rows
    } == brute_force.remove_repeated_windows(texts, 20)
    assert {n: tuple(rest) for n, *rest in cluster_rows} == brute_force.k_means(vectors)


def test_pipeline_retries_do_not_drop_or_duplicate_documents(with_retries, tmp_path):
    benchmark_item = prose(20, "item")
    passage = prose(55, "passage")
    pq.write_table(
        pa.table({"item_id": [1], "text": [benchmark_item]}),
        tmp_path / "benchmark.parquet",
    )
    pq.write_table(
        pa.table({"doc_id": [0], "source": ["web"]}), tmp_path / "documents.parquet"
    )
    clean = {n: prose(200, n) for n in range(30)} | {30: f"{prose(90, 30)} {passage}"}
    dirty = {
        40: None,
        41: f"{clean[0]} more",
        42: f"{passage} {prose(90, 42)}",
        43: f"{prose(90, 43)} {benchmark_item}",
    }
    rows = [(n, text, "web") for n, text in (clean | dirty).items()]
    actual = with_retries(filter_documents, rows, str(tmp_path))
    assert actual == [(n, text, 1) for n, text in (clean | {42: prose(90, 42)}).items()]


def test_archives_each_page_exactly_once_despite_partial_writes(with_retries, tmp_path):
    rows = [(n, f"page/{n}", prose(3_000, n % 150)) for n in range(200)]
    folder = tmp_path / "archives"
    records = with_retries(archive_pages, rows, str(folder))
    assert records == [(n, n - 150 if n >= 150 else None, None) for n in range(200)]
    assert any(folder.glob("*.open"))
