"""Readers for folders of small UTF-8 files: saved pages and manually maintained URL lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forecourt.functions.text import strip
from forecourt.session import prepare_session
from forecourt.sources.listing import (
    FileListing,
    require_existing_path,
    is_hidden_from_spark,
    list_files,
    escape_glob,
)

PAGE_SUFFIX = ".html"
# SQL expression for the cache key of a page file.
FILE_KEY = f"left(file_name, length(file_name) - {len(PAGE_SUFFIX)}) AS cache_key"

_URL = strip("substring_index(line, '#', 1)")


def list_pages(spark: SparkSession, folder: str) -> FileListing:
    """List the ``<cache_key>.html`` files in a page folder, non-recursively."""
    return list_files(prepare_session(spark), folder, PAGE_SUFFIX)


def read_pages(listing: FileListing) -> DataFrame:
    """Return ``(file_name, cache_key, html)`` for each listed page file, including empty files."""
    return listing.read().selectExpr("file_name", FILE_KEY, "content AS html")


def read_html_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read all pages in a folder; see :func:`read_pages`."""
    return read_pages(list_pages(spark, folder))


def read_seed_urls(spark: SparkSession, path: str) -> DataFrame:
    """Read seed URLs from a folder of ``.txt`` files or a single file; see :func:`split_url_lists`."""
    return split_url_lists(list_files(spark, path, ".txt").read())


def read_seed_file(spark: SparkSession, path: str) -> DataFrame:
    """Read one ``url`` per line from a single file. URLs are not numbered, so a large file can be split across tasks."""
    location = require_existing_path(spark, path)
    if not location.is_file():
        raise IsADirectoryError(f"expected one file of URLs: {path}")
    if is_hidden_from_spark(location.uri.rpartition("/")[2]):
        return read_seed_urls(spark, path).select("url")
    return (
        spark.read.text(escape_glob(location.uri))
        .toDF("line")
        .selectExpr(f"{_URL} AS url")
        .filter("url <> ''")
    )


def split_url_lists(files_df: DataFrame) -> DataFrame:
    """Return ``(file_name, url_no, url)`` for each line, skipping comments and blank lines.

    Lines are truncated at the first ``#``, which also removes URL fragments. Duplicates are kept.
    """
    lines = r"split(content, '[\\r\\n]+')"
    urls = f"array_remove(transform({lines}, line -> {_URL}), '')"
    return files_df.selectExpr(
        "file_name", f"posexplode({urls}) AS (position, url)"
    ).selectExpr("file_name", "position + 1 AS url_no", "url")


def _require_existing_path(spark: SparkSession, path: str) -> Location:
    location = Location(spark, str(path))
    if not location.exists():
        raise FileNotFoundError(f"no such file or folder: {path}")
    return location


def _needs_direct_read(file: Location) -> bool:
    return bool(re.match(r"[._]|.*:", file.uri.rpartition("/")[2]))


def _escape_glob(location: Location) -> str:
    """Escape glob characters so that Spark treats the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", location.uri)


def _scan(spark: SparkSession, location: Location, pattern: str) -> DataFrame:
    # Recursive lookup disables partition discovery, which a subfolder named a=b would otherwise trigger.
    files_df = spark.read.load(
        _escape_glob(location),
        "binaryFile",
        pathGlobFilter=pattern,
        recursiveFileLookup=True,
    )
    depth = len([segment for segment in location.uri.split("/") if segment]) + (
        not location.is_file()
    )
    name = "url_decode(replace(substring_index(uri, '/', -1), '+', '%2B'))"
    path_filter = f"size(split(uri, '/+')) = {depth} AND NOT contains({name}, ':')"

    # Spark lists empty files but returns no rows for them, so convert its listing to a DataFrame inside the JVM.
    listing = getattr(
        spark._jvm, "scala.collection.immutable.ArraySeq"
    ).unsafeWrapArray(files_df._jdf.inputFiles())
    listing = getattr(spark._jvm, "scala.jdk.javaapi.CollectionConverters").asJava(
        listing
    )
    string_encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    n_tasks = max(
        spark.sparkContext.defaultParallelism, listing.size() // FILES_PER_TASK
    )
    uris = spark._jsparkSession.createDataset(
        spark._jsc.parallelize(listing, n_tasks).rdd(), string_encoder
    )
    listed_df = (
        DataFrame(uris.toDF(), spark)
        .toDF("uri")
        .filter(path_filter)
        .selectExpr(f"{name} AS file_name", "''")
    )

    non_empty_df = (
        files_df.selectExpr("_metadata.file_path AS uri", "content")
        .filter(path_filter)
        .selectExpr(f"{name} AS file_name", "string(content) AS content")
        .coalesce(n_tasks)
    )
    return non_empty_df.union(listed_df.join(non_empty_df, "file_name", "left_anti"))


def _read_directly(spark: SparkSession, uris: list[str]) -> DataFrame:
    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in (uri for batch in batches for uri in batch["uri"].to_pylist()):
            try:
                fs, path = open_in_task(uri)
                with fs.open_input_file(path) as file:
                    content = file.read()
            except (OSError, pa.ArrowException) as error:
                raise OSError(
                    f"cannot read {uri}; rename it without a colon or leading dot or underscore"
                ) from error
            yield pa.record_batch(
                {"file_name": [uri.rpartition("/")[2]], "content": [content]}
            )

    ship_library(spark)
    paths = spark.createDataFrame(pa.table({"uri": uris})).repartition(
        len(uris) // FILES_PER_TASK + 1
    )
    return paths.mapInArrow(read_files, "file_name string, content binary").selectExpr(
        "file_name", "string(content) content"
    )
