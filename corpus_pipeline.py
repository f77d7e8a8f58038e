"""Five-stage pipeline that turns raw documents into a training mix.

Each stage is a function of ``(spark, docs, sf_dir)`` that processes the full output of the previous stage.
``sf_dir`` is the data directory containing ``documents`` and ``benchmark``. All stages except the last
preserve the input columns. Extra columns pass through, but the last stage overwrites an existing ``epoch``
column. No stage truncates long texts, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from forecourt.llm.decontamination import decontaminate
from forecourt.llm.mixing import assign_cyclic_weights, mix_sources
from forecourt.llm.near_duplicates import drop_near_duplicates
from forecourt.llm.quality import filter_quality
from forecourt.llm.queries import SOURCE_WEIGHTS, read_benchmark, read_documents
from forecourt.llm.repeats import remove_repeats
from forecourt.session import build_session, prepare_session
from forecourt.sources.parquet import write_parquet
from forecourt.sources.scratch import scratch_folder, scratch_scope


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents using the quality rules and the source-level verdict.

    Null and empty texts are dropped, and long texts are evaluated in full. A source whose rate equals a
    threshold gets the more lenient verdict. Duplicate rows are retained.
    """
    prepare_session(spark)
    return filter_quality(docs)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate cluster.

    Null and empty texts are not clustered and are retained. Long texts are compared in full. Ties on ID
    are broken by hash. Identical rows are deduplicated.
    """
    prepare_session(spark)
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages after their first occurrence and update ``n_chars``.

    A document is dropped only if all its text is removed. Null and empty texts are retained, and long texts
    are searched in full. Ties on ID are broken by hash. Duplicate rows do not count as repeats of each other.
    """
    prepare_session(spark)
    return remove_repeats(docs, length_col="n_chars")


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop every row that contains a benchmark item.

    Null and empty texts count as uncontaminated, and long texts are searched in full. Ties between benchmark
    items do not affect the result. Duplicate rows are retained or dropped together.
    """
    prepare_session(spark)
    return decontaminate(docs, read_benchmark(spark, sf_dir))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample rows by source weight, numbering the copies of each row in ``epoch``.

    Weights are assigned over the sources of the raw documents, so filtering out a source does not shift the
    other weights. Null and empty texts are excluded, and long texts are not truncated. Duplicate rows rank
    equally and are sampled together.
    """
    sources = (
        read_documents(spark, sf_dir).select("source").union(docs.select("source"))
    )
    return mix_sources(docs, assign_cyclic_weights(sources, SOURCE_WEIGHTS))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("source_mix", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is written to Parquet, read back for the next stage, and deleted once that stage has
    written its own output.
    """
    docs = read_documents(spark, sf_dir)
    previous_folder = None
    for name, stage in STAGES:
        folder = scratch_folder(spark, name)
        with scratch_scope(spark):
            output_df = stage(spark, docs, sf_dir)
            write_parquet(output_df, f"{folder.uri}/documents")
        docs = spark.read.schema(output_df.schema).parquet(f"{folder.uri}/documents")
        if previous_folder:
            previous_folder.remove()
        previous_folder = folder
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn a folder's documents into a training mix."
    )
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="new folder for the mix")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.output_dir)
