"""Tests for lossless WARC round trips and for reporting and skipping deliberately corrupted records."""

import base64
import gzip
import hashlib
import io
import random
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st

from forecourt.llm.queries import read_reference_sql, warc_round_trip
from forecourt.llm.warc import read_archives, resolve_revisits, write_archives
from forecourt.llm.warc_records import pack_record, read_records
from tests.llm.support import pages, prose
from tests.support import assert_same_rows, at, run_in_duckdb, tuples

RANDOM_BYTES = random.Random(1).randbytes(50_000)
EDGE_CASE_PAYLOADS = st.sampled_from(
    [b"\r\n\r\n", b"WARC/1.1\r\nContent-Length: 3", b"\x1f\x8b\x08", RANDOM_BYTES]
)


def read(archive):
    return [
        (record.payload, record.error) for record in read_records(io.BytesIO(archive))
    ]


def make_external_warc_record(headers, block):
    return gzip.compress(b"WARC/1.0\r\n%s\r\n\r\n%s\r\n\r\n" % (headers, block))


@given(
    st.lists(
        st.lists(EDGE_CASE_PAYLOADS | st.binary(), max_size=4).map(b"".join), max_size=5
    )
)
def test_arbitrary_blocks_round_trip_with_correct_offsets(blocks):
    members = [pack_record({"WARC-Type": "resource"}, block) for block in blocks]
    records = list(read_records(io.BytesIO(b"".join(members))))
    assert [(record.payload, record.error) for record in records] == [
        (block, None) for block in blocks
    ]
    assert [record.offset for record in records] == [
        sum(map(len, members[:n])) for n in range(len(members))
    ]


def test_verifies_block_digest_of_external_records():
    digest = b"warc-block-digest:\r\n sha1:" + base64.b32encode(
        hashlib.sha1(b"abc").digest()
    )
    archive = b"".join(
        make_external_warc_record(b"content-length: 3\r\n" + digest, block)
        for block in (b"abc", b"abd")
    )
    assert read(archive) == [
        (b"abc", None),
        (b"abd", "the block digest does not match"),
    ]


def test_reader_recovers_after_corrupt_records():
    valid = pack_record({}, b"good")
    bit_flipped = valid[:30] + bytes([valid[30] ^ 255]) + valid[31:]
    malformed = [
        make_external_warc_record(header, b"abc")
        for header in (b"Content-Length: 2", b"Content-Length: 4", b"X: y")
    ]
    for corrupt in (
        bit_flipped,
        valid[:40],
        b"junk" * 20_000,
        gzip.compress(b"no record"),
        *malformed,
    ):
        first, (payload, error), last = read(valid + corrupt + valid)
        assert first == last == (b"good", None) and payload is None and error
    assert read(valid + valid[:-3])[1] == (None, "the archive ends within a record")


def test_sample_round_trip_matches_reference_sql(spark, data_dir):
    assert_same_rows(
        warc_round_trip(spark, data_dir).toArrow(),
        run_in_duckdb(read_reference_sql("warc_round_trip"), data_dir),
    )


def test_random_round_trip_matches_reference_deduplication(spark, tmp_path):
    rng = random.Random(5)
    page_ids = rng.sample(range(999), 300)
    html_by_id = {
        n: rng.choice([None, prose(rng.randrange(30), rng.randrange(3))])
        for n in page_ids
    }
    pages(spark, ((n, "u", html) for n, html in html_by_id.items())).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    first_id_by_payload, expected = {}, []
    for page_id in sorted(html_by_id):
        payload = (html_by_id[page_id] or "").encode()
        first_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= 100
            else page_id
        )
        record = ("response", None) if first_id == page_id else ("revisit", first_id)
        expected.append(
            (page_id, len(payload), hashlib.sha256(payload).hexdigest(), *record, None)
        )
    assert tuples(warc_round_trip(spark, str(tmp_path))) == expected


def test_edge_case_rows_round_trip(spark, as_if_large, tmp_path):
    archive_dir = tmp_path / "new archives"
    text_100_bytes = "é" * 50
    long_text = prose(400_000, 1)
    rows = [
        (5, "u", text_100_bytes),
        (None, "u", text_100_bytes),
        (2, "u", text_100_bytes),
        (2, "u", text_100_bytes),
        (3, "a b\r\nX: y", None),
    ]
    rows += [(4, None, ""), (6, "u", "x" * 99), (7, "u", "x" * 99), (8, "ü", long_text)]
    written_df = write_archives(
        pages(spark, rows), str(archive_dir), at(), archive_bytes=500
    )
    assert {Path(archive).name for archive, in tuples(written_df, "archive")} == {
        file.name for file in archive_dir.iterdir()
    }
    assert all(
        gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n")
        for file in archive_dir.iterdir()
    )
    (archive_dir / "of-a-lost-task.warc.gz.open").write_bytes(pack_record({}, b"draft"))

    records_df = read_archives(spark, str(archive_dir))
    assert tuples(
        records_df.filter("page_id IN (3, 4, 5, 8)"), "page_id", "url", "payload"
    ) == [
        (3, "a%20b%0D%0AX:%20y", b""),
        (4, "about:blank", b""),
        (5, "u", b""),
        (8, "ü", long_text.encode()),
    ]
    assert tuples(
        resolve_revisits(records_df),
        "page_id",
        "payload_bytes",
        "record_type",
        "refers_to",
        "error",
    ) == [
        (None, 100, "revisit", 2, None),
        *[(2, 100, "response", None, None)] * 2,
        *[(n, 0, "response", None, None) for n in (3, 4)],
        (5, 100, "revisit", 2, None),
        *[(n, 99, "response", None, None) for n in (6, 7)],
        (8, len(long_text.encode()), "response", None, None),
    ]
    assert tuples(resolve_revisits(records_df.filter("page_id = 5")), "error") == [
        ("the revisited response is missing",)
    ]
    with pytest.raises(FileExistsError):
        write_archives(pages(spark, rows), str(archive_dir), at())


def test_empty_table(spark, tmp_path):
    assert tuples(write_archives(pages(spark, []), str(tmp_path / "none"), at())) == []
    assert tuples(resolve_revisits(read_archives(spark, str(tmp_path / "none")))) == []
