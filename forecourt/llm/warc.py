"""Write pages to WARC archives and read them back, deduplicating identical payloads.

Tasks stream the archives directly, so memory use depends on record size rather than archive size. The
folder must be on a file system accessible to both Spark and Arrow: a shared mount, HDFS, S3 or GCS.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.llm.batches import BATCH_BYTES, Columns, map_batches, map_partitions
from forecourt.llm.warc_records import pack_record, read_records
from forecourt.operators.bloom import bloom_split
from forecourt.operators.skew import salted_join
from forecourt.sources.filesystem import Location, open_in_task
from forecourt.sources.scratch import materialize

# Below this payload size, a revisit record would not save space.
MIN_REVISIT_BYTES = 100
ARCHIVE_BYTES = 1_000_000_000

# The standard WARC profile for a revisit record with an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_ID_FIELD = "Page-ID"

_HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_IN_PROGRESS_SUFFIX = ".open"
_RECORD_SCHEMA = """archive string, offset bigint, record_id string, record_type string, page_id bigint, url string,
    refers_to_record string, payload_digest string, payload_bytes bigint, payload binary, error string"""


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one WARC record per row to archives in a new folder and return ``(archive, n_records, n_bytes)``.

    The payload is the UTF-8 encoded HTML. Among pages sharing a payload of at least ``MIN_REVISIT_BYTES``,
    the one with the smallest ID is written as a response and the rest as revisits. Tasks write temporary
    files that are committed only on success, so executor loss cannot duplicate or drop records.

    Null HTML becomes an empty payload, and long pages are never split or truncated. A null URL becomes
    ``about:blank``; spaces and control characters in URLs are percent-encoded. A page without an ID is never
    a revisit target. Rows tied for the smallest ID, such as duplicates, are each written as that same
    response. Other columns are ignored, and empty input gives an empty folder.

    Raises ``FileExistsError`` if the folder already exists.
    """
    target = Location(pages.sparkSession, folder)
    if target.exists():
        raise FileExistsError(f"{target.uri} exists; archives go into a new folder")
    target.make_folder()

    payloads = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "make_valid_utf8(url) AS url",
        "coalesce(html, '') AS html",
    )
    payloads = payloads.selectExpr(
        "page_id", "url", "binary(html) AS payload", "sha2(html, 256) AS digest"
    )
    originals = materialize(
        payloads.filter(F.length("payload") >= MIN_REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), F.count("*").alias("n_pages"))
        .filter("n_pages > 1")
    )
    # Pages with a unique payload bypass the join and are written without a shuffle.
    duplicate_candidates, unique_pages = bloom_split(
        payloads, originals.select("digest")
    )
    output_pages = salted_join(
        duplicate_candidates, originals, ["digest"], ["page_id", "url"]
    )
    output_pages = output_pages.unionByName(unique_pages, allowMissingColumns=True)
    write = partial(
        _write_temp_archives,
        target.uri,
        f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
        archive_bytes,
    )
    schema = "archive string, n_records bigint, n_bytes bigint"
    return materialize(
        map_batches(
            materialize(map_partitions(output_pages, write, schema)),
            _commit_archives,
            schema,
        )
    )


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the folder's ``*.warc.gz`` files into one row per record, with its location, main headers and ``payload``.

    ``error`` is null if the framing is valid and all declared digests match. A corrupt byte range gives
    one row with an error and null record fields, and later records are still read. A revisit's own
    payload is empty. Missing headers are null, and a folder without archives gives no rows.
    """
    # Only paths are read here. Spark distributes the files across tasks by size.
    files = spark.read.load(folder, "binaryFile", pathGlobFilter="*.warc.gz").select(
        "path"
    )
    return map_partitions(files, _read_files, _RECORD_SCHEMA)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return ``(page_id, payload_bytes, payload_digest, record_type, refers_to, error)`` for each record.

    A revisit gets the payload size of the response it references, and that response's page ID in
    ``refers_to``. If there is no such response with a matching digest, ``error`` is set.
    """
    headers = materialize(records.drop("payload", "url"))
    join_keys = ["refers_to_record", "payload_digest"]
    revisits = headers.filter("record_type = 'revisit'").drop("payload_bytes")
    responses = (
        headers.filter("record_type = 'response' AND error IS NULL")
        .groupBy(F.col("record_id").alias("refers_to_record"), "payload_digest")
        .agg(
            F.min("page_id").alias("refers_to"),
            F.min("payload_bytes").alias("payload_bytes"),
        )
    )
    resolved = salted_join(
        revisits, responses, join_keys, ["archive", "offset"]
    ).withColumn(
        "error",
        F.expr(
            "coalesce(error, if(payload_bytes IS NULL, 'the revisited response is missing', NULL))"
        ),
    )
    return resolved.unionByName(
        headers.filter("NOT record_type <=> 'revisit'"), allowMissingColumns=True
    ).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "error",
    )


def _pack_page(page: dict, date: str) -> bytes:
    def make_record_id(page_id: int | None) -> str:
        name = f"{page['url'] if page_id is None else page_id} {page['digest']}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_OID, name).urn}>"

    is_revisit = page["original"] not in (None, page["page_id"])
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(
            r"[\x00-\x20\x7f]",
            lambda match: quote(match[0]),
            page["url"] or "about:blank",
        ),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page["page_id"] is not None:
        headers[PAGE_ID_FIELD] = page["page_id"]
    if is_revisit:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": make_record_id(page["original"]),
        }
    http_header = _HTTP_HEADER.format(len(page["payload"]))
    return pack_record(
        headers, http_header.encode() + (b"" if is_revisit else page["payload"])
    )


def _write_temp_archives(
    folder: str, date: str, archive_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    members = (
        _pack_page(page, date) for batch in batches for page in batch.to_pylist()
    )
    for first_member in members:
        archive = f"{folder}/pages-{uuid.uuid4().hex}.warc.gz"
        n_records = 0
        n_bytes = 0
        fs, path = open_in_task(archive + _IN_PROGRESS_SUFFIX)
        with fs.open_output_stream(
            path, compression=None, buffer_size=BATCH_BYTES
        ) as temp_file:
            for member in chain([first_member], members):
                n_records, n_bytes = n_records + 1, n_bytes + temp_file.write(member)
                if n_bytes >= archive_bytes:
                    break
        yield [{"archive": archive, "n_records": n_records, "n_bytes": n_bytes}]


def _commit_archives(batch: pa.RecordBatch) -> Columns:
    for archive in batch["archive"].to_pylist():
        fs, path = open_in_task(archive)
        if (
            fs.get_file_info(path).type == FileType.NotFound
        ):  # Skip files committed by an earlier attempt
            fs.move(path + _IN_PROGRESS_SUFFIX, path)
    return batch.to_pydict()


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    rows, n_bytes = [], 0
    for archive in (
        archive for batch in batches for archive in batch["path"].to_pylist()
    ):
        fs, path = open_in_task(archive)
        with fs.open_input_file(path) as stream:
            for offset, headers, payload, error in read_records(stream):
                page_id, digest = headers.get(PAGE_ID_FIELD.lower(), ""), headers.get(
                    "warc-payload-digest"
                )
                rows.append(
                    {
                        "archive": archive,
                        "offset": offset,
                        "record_id": headers.get("warc-record-id"),
                        "record_type": headers.get("warc-type"),
                        "page_id": (
                            int(page_id)
                            if page_id.removeprefix("-").isdecimal()
                            else None
                        ),
                        "url": headers.get("warc-target-uri"),
                        "refers_to_record": headers.get("warc-refers-to"),
                        "payload_digest": digest and digest.partition(":")[2],
                        "payload_bytes": None if payload is None else len(payload),
                        "payload": payload,
                        "error": error,
                    }
                )
                n_bytes += len(payload or b"") + sum(map(len, headers.values()))
                if n_bytes >= BATCH_BYTES:
                    yield rows
                    rows, n_bytes = [], 0
    yield rows
