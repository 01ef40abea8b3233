"""Streaming WARC 1.1 reader and writer. At most one chunk of a payload is held in memory."""

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterable, Iterator
from itertools import count
from typing import BinaryIO, NamedTuple

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MAX_HEADER_BYTES = 2**20
_GZIP_MAGIC = b"\x1f\x8b"
_TERMINATOR = b"\r\n\r\n"


class WarcError(ValueError):
    """An archive or chunk table is truncated, out of order or does not match its digests."""


class Chunk(NamedTuple):
    """One row of the chunked record table.

    A record's content block is its ``http_header``, which may be empty, followed by its payload.
    ``payload_bytes`` and ``payload_digest`` are the declared values; a revisit declares the digest
    of the original payload and zero bytes. ``running_digest`` is the SHA-1 of the payload up to
    the end of this chunk, so the last chunk's value verifies the whole payload.
    """

    record_id: str
    record_type: str
    target_uri: str | None
    date: str | None
    content_type: str | None
    http_header: bytes
    refers_to: str | None
    payload_bytes: int
    payload_digest: str | None
    chunk_no: int
    data: bytes
    is_last: bool
    running_digest: str | None = None


CHUNK_SCHEMA = (
    "record_id string, record_type string, target_uri string, date string, content_type string, "
    "http_header binary, refers_to string, payload_bytes bigint, payload_digest string, "
    "chunk_no bigint, data binary, is_last boolean, running_digest string"
)


def _serialise_header(chunk: Chunk) -> bytes:
    is_revisit = chunk.record_type == "revisit"
    digest = (
        chunk.payload_digest
        and base64.b32encode(bytes.fromhex(chunk.payload_digest)).decode()
    )
    fields = {
        "WARC-Type": chunk.record_type,
        "WARC-Record-ID": f"<{chunk.record_id}>",
        "WARC-Date": chunk.date,
        "WARC-Target-URI": chunk.target_uri,
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": chunk.refers_to and f"<{chunk.refers_to}>",
        "WARC-Payload-Digest": digest and f"sha1:{digest}",
        "Content-Type": chunk.content_type,
        "Content-Length": str(len(chunk.http_header) + chunk.payload_bytes),
    }
    lines = [f"{name}: {value}" for name, value in fields.items() if value]
    if any("\n" in line or "\r" in line for line in lines):
        raise WarcError(f"a header of {chunk.record_id!r} holds a line break")
    return "\r\n".join(["WARC/1.1", *lines]).encode() + _TERMINATOR + chunk.http_header


def write_record(
    chunks: Iterable[Chunk], sink: BinaryIO, compression_level: int
) -> None:
    """Write the next record in a chunk stream as one gzip member, validating its digest."""
    compressor = zlib.compressobj(compression_level, wbits=16 + zlib.MAX_WBITS)
    digest = hashlib.sha1()
    n_bytes = 0
    first_chunk = None
    for chunk_no, chunk in enumerate(chunks):
        first_chunk = first_chunk or chunk
        if (chunk.record_id, chunk.chunk_no) != (first_chunk.record_id, chunk_no):
            break
        digest.update(chunk.data)
        n_bytes += len(chunk.data)
        sink.write(
            compressor.compress(
                (b"" if chunk_no else _serialise_header(chunk)) + chunk.data
            )
        )
        if chunk.is_last:
            _validate_payload(first_chunk, n_bytes, digest.hexdigest())
            sink.write(compressor.compress(_TERMINATOR) + compressor.flush())
            return
    raise WarcError(
        f"the chunks of {first_chunk and first_chunk.record_id} are incomplete or out of order"
    )


def _validate_payload(record: Chunk, n_bytes: int, digest: str) -> None:
    has_digest = record.payload_digest and record.record_type != "revisit"
    if n_bytes != record.payload_bytes or (
        has_digest and digest != record.payload_digest
    ):
        raise WarcError(f"the payload of {record.record_id} does not match its header")


def read_chunks(source: BinaryIO, chunk_bytes: int) -> Iterator[Chunk]:
    """Yield all record chunks from a plain or gzipped archive; an empty payload is one chunk."""
    stream = io.BufferedReader(source, 2**20)
    if stream.peek(2).startswith(_GZIP_MAGIC):
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream))
    try:
        while line := stream.readline(MAX_HEADER_BYTES):
            if line.startswith(b"WARC/"):
                yield from _read_record(stream, chunk_bytes)
            elif line.strip():
                raise WarcError(f"expected a WARC record, found {line[:40]!r}")
    except (EOFError, gzip.BadGzipFile, zlib.error) as error:
        raise WarcError(f"the compressed archive is damaged: {error}") from error


def _read_header(stream: BinaryIO, max_bytes: int) -> bytes:
    """Read up to and including the next empty line, but no more than ``max_bytes``."""
    header = bytearray()
    while (line := stream.readline(max_bytes - len(header))).rstrip(b"\r\n"):
        header += line
    return bytes(header + line)


def _fields(header: bytes) -> dict[str, str]:
    """Parse header fields into a dict keyed by lowercase name, unfolding continuation lines."""
    unfolded = re.sub(r"\r?\n[ \t]+", " ", header.decode(errors="replace"))
    parts = (line.partition(":") for line in unfolded.split("\n"))
    return {name.lower(): value.strip(" \t\r") for name, _, value in parts}


def _read_record(stream: BinaryIO, chunk_bytes: int) -> Iterator[Chunk]:
    fields = _fields(_read_header(stream, MAX_HEADER_BYTES))
    if not (
        fields.get("content-length", "").isdecimal() and "warc-record-id" in fields
    ):
        raise WarcError("a record lacks its id or its length")
    remaining_bytes = int(fields["content-length"])
    is_http = fields.get("content-type", "").startswith("application/http")
    http_header = (
        _read_header(stream, min(remaining_bytes, MAX_HEADER_BYTES)) if is_http else b""
    )
    remaining_bytes -= len(http_header)
    header = (
        fields["warc-record-id"].strip("<>"),
        fields.get("warc-type"),
        fields.get("warc-target-uri"),
        fields.get("warc-date"),
        fields.get("content-type"),
        http_header,
        fields.get("warc-refers-to", "").strip("<>") or None,
        remaining_bytes,
        _hex_sha1(fields.get("warc-payload-digest", "")),
    )
    digest = hashlib.sha1()
    for chunk_no in count():
        read_size = min(remaining_bytes, chunk_bytes)
        if len(data := stream.read(read_size)) < read_size:
            raise WarcError(f"the archive ends inside {header[0]}")
        digest.update(data)
        remaining_bytes -= read_size
        yield Chunk(*header, chunk_no, data, not remaining_bytes, digest.hexdigest())
        if not remaining_bytes:
            return


def _hex_sha1(declared_digest: str) -> str | None:
    """Convert a ``sha1:`` digest in base32 or base16 to hex; return None for other algorithms."""
    algorithm, _, value = declared_digest.lower().partition(":")
    if algorithm != "sha1":
        return None
    return base64.b32decode(value, casefold=True).hex() if len(value) == 32 else value
