"""List a directory's files as a DataFrame that can be filtered and joined before any file is opened.

The directory is listed once, non-recursively. The driver writes the file names to Parquet in
batches and holds at most ``NAMES_AT_A_TIME`` of them in memory, regardless of directory size.
"""

from __future__ import annotations

import io
import math
import re
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileType
from pyspark.sql import DataFrame, SparkSession

from forecourt.shipping import ship_library
from forecourt.sources.filesystem import Location, open_in_task
from forecourt.sources.scratch import scratch_path

NAMES_AT_A_TIME = 100_000

# Approximate per-task limits on files and bytes, whichever is reached first. Each task reads files concurrently.
FILES_PER_TASK = 2_000
BYTES_PER_TASK = 256 * 2**20
OPEN_FILES = 16
BYTES_PER_BATCH = 4 * 2**20

_MIN_BYTES_PER_TASK = 2**20
_CONTENT_SCHEMA = "file_name string, content binary"


@dataclass(frozen=True)
class FileListing:
    """Files directly in ``folder``. ``files`` has ``(file_name, n_bytes)``; ``n_files`` and ``n_bytes`` are totals."""

    folder: str
    files: DataFrame
    n_files: int
    n_bytes: int

    def only(self, files_df: DataFrame) -> FileListing:
        """Return a listing for a subset of the files. ``files_df`` should be a plain scan or materialized."""
        totals = files_df.selectExpr("count(*)", "coalesce(sum(n_bytes), 0)").first()
        return FileListing(
            self.folder, files_df.select("file_name", "n_bytes"), *totals
        )

    def read(self) -> DataFrame:
        """Return ``(file_name, content)`` for every file, including empty ones. An unreadable file fails the job.

        Only the file names are shuffled, to distribute them across tasks.
        """
        contents_df = (
            self._read_in_tasks()
            if _tasks_can_open(self.folder)
            else self._read_through_spark()
        )
        return contents_df.selectExpr("file_name", "string(content) AS content")

    def _read_in_tasks(self) -> DataFrame:
        spark = self.files.sparkSession
        ship_library(spark)
        min_tasks = min(
            spark.sparkContext.defaultParallelism,
            self.n_bytes // _MIN_BYTES_PER_TASK + 1,
        )
        n_tasks = math.ceil(
            max(min_tasks, self.n_files / FILES_PER_TASK, self.n_bytes / BYTES_PER_TASK)
        )
        files_df = self.files.repartition(n_tasks, "file_name")
        return files_df.mapInArrow(partial(_read_files, self.folder), _CONTENT_SCHEMA)

    def _read_through_spark(self) -> DataFrame:
        """Read from a Hadoop-only file system. Spark's reader gets its paths from the driver, so they are batched."""
        spark = self.files.sparkSession
        staging_dir = Location(spark, scratch_path(spark, "contents"))
        staging_dir.make_folder()
        names = (
            row.file_name for row in self.files.filter("n_bytes > 0").toLocalIterator()
        )
        for batch in batched(names, NAMES_AT_A_TIME):
            if hidden_name := next(filter(is_hidden_from_spark, batch), None):
                raise OSError(
                    f"cannot read {self.folder}/{hidden_name}; drop its colon or its leading dot or underscore"
                )
            binary_df = spark.read.load(
                [escape_glob(f"{self.folder}/{name}") for name in batch], "binaryFile"
            )
            contents_df = binary_df.selectExpr(
                "substring_index(path, '/', -1) AS file_name", "content"
            )
            contents_df.coalesce(spark.sparkContext.defaultParallelism).write.mode(
                "append"
            ).parquet(staging_dir.uri)
        empty_files_df = self.files.filter("n_bytes = 0").selectExpr("file_name", "X''")
        return (
            spark.read.schema(_CONTENT_SCHEMA)
            .parquet(staging_dir.uri)
            .union(empty_files_df)
        )


def list_files(spark: SparkSession, path: str, suffix: str) -> FileListing:
    """List the files ending in ``suffix`` directly under ``path``, or just ``path`` if it is a file."""
    location = require_existing_path(spark, path)
    if location.is_file():
        folder, _, name = location.uri.rpartition("/")
        entries = [(name, location.size())]
    else:
        folder = location.uri.rstrip("/")
        entries = (
            (name, size)
            for name, size in location.children()
            if size is not None and name.endswith(suffix)
        )

    listing_dir = Location(spark, scratch_path(spark, "listing"))
    n_files = 0
    n_bytes = 0
    listing_dir.make_folder()
    for batch in batched(entries, NAMES_AT_A_TIME):
        names, sizes = zip(*batch)
        pq.write_table(
            pa.table({"file_name": names, "n_bytes": sizes}), buffer := io.BytesIO()
        )
        Location(spark, f"{listing_dir.uri}/from-{n_files}.parquet").publish(
            buffer.getvalue()
        )
        n_files = n_files + len(names)
        n_bytes = n_bytes + sum(sizes)
    return FileListing(
        folder,
        spark.read.schema("file_name string, n_bytes bigint").parquet(listing_dir.uri),
        n_files,
        n_bytes,
    )


def require_existing_path(spark: SparkSession, path: str) -> Location:
    location = Location(spark, str(path))
    if not location.exists():
        raise FileNotFoundError(f"no such file or folder: {path}")
    return location


def is_hidden_from_spark(file_name: str) -> bool:
    """Return whether Spark skips the file (leading dot or underscore) or cannot open it (colon in the name)."""
    return bool(re.match(r"[._]|.*:", file_name))


def escape_glob(uri: str) -> str:
    """Escape glob metacharacters so that Spark treats the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", uri)


def _tasks_can_open(folder: str) -> bool:
    try:
        fs, path = open_in_task(folder)
        return fs.get_file_info(path).type == FileType.Directory
    except (OSError, pa.ArrowException):
        return False


def _read_files(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, path = open_in_task(folder)

    def read_file(name: str) -> bytes:
        try:
            with fs.open_input_file(f"{path}/{name}") as file:
                return file.read()
        except (OSError, pa.ArrowException) as error:
            raise OSError(f"cannot read {folder}/{name}") from error

    with ThreadPoolExecutor(OPEN_FILES) as pool:
        for batch in batches:
            split_indices = (
                np.flatnonzero(
                    np.diff(batch["n_bytes"].to_numpy().cumsum() // BYTES_PER_BATCH)
                )
                + 1
            )
            for names in np.split(
                batch["file_name"].to_numpy(zero_copy_only=False), split_indices
            ):
                yield pa.record_batch(
                    {"file_name": names, "content": list(pool.map(read_file, names))}
                )
