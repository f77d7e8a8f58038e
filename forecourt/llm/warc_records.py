"""Serialize and parse WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

CHUNK_BYTES = 32 * 1024
MAX_HEADER_BYTES = 64 * 1024 * 1024

_GZIP = zlib.MAX_WBITS | 16
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"


class Record(NamedTuple):
    """A record at ``offset`` in its archive, with header names in lower case. ``error`` is None if it is sound."""

    offset: int
    headers: dict[str, str]
    payload: bytes | None
    error: str | None


class _CorruptRecordError(ValueError):
    """Raised when a gzip member does not contain exactly one correctly framed record."""


def pack_record(
    headers: Mapping[str, str], block: bytes, compression_level: int = 4
) -> bytes:
    """Serialize a record as one gzip member, adding the block's length and digest to the headers."""
    digest = hashlib.sha256(block).hexdigest()
    fields = {
        **headers,
        "WARC-Block-Digest": f"sha256:{digest}",
        "Content-Length": len(block),
    }
    header_text = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return zlib.compress(
        b"".join([header_text.encode(), _BLANK_LINE, block, _BLANK_LINE]),
        compression_level,
        _GZIP,
    )


def read_records(archive: BinaryIO) -> Iterator[Record]:
    """Read an archive sequentially, keeping one record in memory at a time.

    A corrupt byte range yields one record with an ``error``, and reading resumes at the next valid member.
    """
    offset, pending, in_corrupt_range = 0, b"", False
    while pending := pending or archive.read(CHUNK_BYTES):
        member = _GzipMemberReader(archive, pending)
        try:
            headers, block = _read_frame(member)
        except (zlib.error, _CorruptRecordError) as error:
            if not in_corrupt_range:
                yield Record(offset, {}, None, str(error))
            offset, pending, in_corrupt_range = (
                _seek_member(archive, offset + 1),
                b"",
                True,
            )
            continue
        is_http = headers.get("content-type", "").startswith("application/http")
        payload = block.partition(_BLANK_LINE)[2] if is_http else block
        yield Record(offset, headers, payload, _digest_error(headers, block, payload))
        pending = member.inflater.unused_data
        in_corrupt_range = False
        offset = archive.tell() - len(pending)


class _GzipMemberReader:
    """A reader that decompresses a single gzip member on demand."""

    def __init__(self, archive: BinaryIO, compressed: bytes):
        self.archive = archive
        self.compressed = compressed
        self.inflater = zlib.decompressobj(_GZIP)

    def read(self) -> bytes:
        """Return the next decompressed chunk, or empty bytes at the end of the member."""
        while not self.inflater.eof:
            compressed = self.compressed or self.archive.read(CHUNK_BYTES)
            decompressed = self.inflater.decompress(compressed, 4 * CHUNK_BYTES)
            self.compressed = self.inflater.unconsumed_tail
            if decompressed:
                return decompressed
            if not compressed and not self.inflater.eof:
                raise _CorruptRecordError("the archive ends within a record")
        return b""


def _read_frame(member: _GzipMemberReader) -> tuple[dict[str, str], bytes]:
    data = bytearray()
    while (header_end := data.find(_BLANK_LINE)) < 0:
        if len(data) > MAX_HEADER_BYTES or not (chunk := member.read()):
            raise _CorruptRecordError("the record's header has no end")
        data += chunk
    unfolded_header = (
        data[:header_end]
        .decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    version, *lines = unfolded_header.split("\r\n")
    headers = {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
    length = headers.get("content-length", "")
    if not version.startswith("WARC/") or not length.isdecimal() or len(length) > 18:
        raise _CorruptRecordError("the record has no WARC version or no length")

    start = header_end + len(_BLANK_LINE)
    end = start + int(length)
    while len(data) <= end + len(_BLANK_LINE) and (chunk := member.read()):
        data += chunk
    if data[end:] != _BLANK_LINE:
        raise _CorruptRecordError("the record is not as long as its header says")
    return headers, bytes(memoryview(data)[start:end])


def _digest_error(headers: dict[str, str], block: bytes, payload: bytes) -> str | None:
    """Verify the declared hex or Base32 digests and return an error message, or None if they match.

    A revisit's payload digest is not checked because it describes the referenced record.
    """
    parts = (
        {"block": block}
        if headers.get("warc-type") == "revisit"
        else {"block": block, "payload": payload}
    )
    for part, content in parts.items():
        if declared_digest := headers.get(f"warc-{part}-digest"):
            algorithm, _, value = declared_digest.lower().partition(":")
            if (algorithm := algorithm.replace("-", "")) not in (
                "md5",
                "sha1",
                "sha256",
                "sha512",
            ):
                return f"the {part} digest is of an unknown kind"
            digest = hashlib.new(algorithm, content).digest()
            if value != digest.hex() and value.rstrip("=") != base64.b32encode(
                digest
            ).decode().lower().rstrip("="):
                return f"the {part} digest does not match"
    return None


def _seek_member(archive: BinaryIO, offset: int) -> int:
    """Seek to the first gzip magic number at or after ``offset``, or to EOF, and return the new position."""
    while True:
        archive.seek(offset)
        chunk = archive.read(CHUNK_BYTES)
        if (magic_index := chunk.find(_GZIP_MAGIC)) >= 0:
            return archive.seek(offset + magic_index)
        if len(chunk) < CHUNK_BYTES:
            return archive.tell()
        offset += len(chunk) - len(_GZIP_MAGIC) + 1
