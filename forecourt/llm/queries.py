"""Queries that apply the corpus operators to the tables in a data directory. Each takes ``(spark, data_dir)``."""

from __future__ import annotations

from datetime import UTC, datetime
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.llm.clustering import cluster_report
from forecourt.llm.decontamination import contamination_report
from forecourt.llm.documents import WORD_PATTERN
from forecourt.llm.importance import importance_report
from forecourt.llm.licenses import license_report
from forecourt.llm.main_text import default_content_model, extract_main_text
from forecourt.llm.mixing import assign_cyclic_weights, mix_report
from forecourt.llm.near_duplicates import near_duplicate_report
from forecourt.llm.quality import quality_report
from forecourt.llm.repeats import repeats_report
from forecourt.llm.substrings import substring_report
from forecourt.llm.url_filter import classify_urls, build_rule_table
from forecourt.llm.warc import read_archives, resolve_revisits, write_archives
from forecourt.session import prepare_session
from forecourt.sources.scratch import scratch_path
from forecourt.sources.sizes import spread

SOURCE_WEIGHTS = (5, 2, 1)
URL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(
        prepare_session(spark).read.parquet(f"{data_dir}/documents.parquet"), "doc_id"
    )


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(
        prepare_session(spark).read.parquet(f"{data_dir}/pages.parquet"), "page_id"
    )


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_session(spark).read.parquet(f"{data_dir}/embeddings.parquet")


def read_reference_sql(name: str) -> str:
    """Load the packaged DuckDB SQL that is the simple reference implementation of a result, or of its exact columns."""
    return files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items in each document, either verbatim or with different numbers, names and units."""
    return contamination_report(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document any passages of at least 50 words that occur earlier in the corpus."""
    return repeats_report(read_documents(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to a corpus-sized data mix, capped at three epochs."""
    docs = read_documents(spark, data_dir)
    return mix_report(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics, failed rules and filter result, using its source as the host."""
    return quality_report(read_documents(spark, data_dir))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using five-word shingles and a similarity threshold of 0.8."""
    return near_duplicate_report(read_documents(spark, data_dir))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses declared in each document and the resulting usage terms."""
    return license_report(read_documents(spark, data_dir))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing boilerplate such as menus, notices, ads and comments."""
    pages = read_pages(spark, data_dir)
    return extract_main_text(pages, default_content_model(pages))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by URL rule, falling back to its host's trust and distrust scores."""
    return classify_urls(
        read_pages(spark, data_dir), build_rule_table(spark, URL_RULES)
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, then read back and verify each page's record."""
    archive_dir = scratch_path(spark, "archives")
    write_archives(read_pages(spark, data_dir), archive_dir, datetime.now(UTC))
    return resolve_revisits(read_archives(spark, archive_dir))


def importance_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's similarity to the benchmark, and its rank if it is selected for the 5% sample."""
    return importance_report(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word substrings and report each document's removed word count and a digest of the remaining words."""
    remaining_text = F.concat_ws(
        " ", F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0)
    )
    report = substring_report(read_documents(spark, data_dir))
    return report.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(remaining_text, 256).alias("kept_sha256"),
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each embedding's cluster (eight clusters, ten iterations), with inertia values and a centroid digest."""
    digest = F.sha2(
        F.concat_ws(",", F.col("centroid").cast("array<string>")), 256
    ).alias("centroid_sha256")
    report = cluster_report(read_embeddings(spark, data_dir))
    return report.select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest
    )
