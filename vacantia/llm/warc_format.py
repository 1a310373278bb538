"""Streaming reader and writer for WARC 1.1 records (ISO 28500) that never buffer an entire record."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

VERSION = b"WARC/1.1"
RECORD_END = b"\r\n\r\n"
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
MAX_HEADER_LINE_BYTES = 2**24
# Window bits that make zlib write a gzip member.
GZIP_WBITS = 31


class PayloadChunk(NamedTuple):
    """A chunk of a record's payload, with the cumulative length and SHA-1 up to the end of the chunk."""

    headers: Mapping[str, str]
    number: int
    is_last: bool
    data: bytes
    bytes_so_far: int
    sha1_so_far: str


def format_digest(sha1_hex: str) -> str:
    return "sha1:" + base64.b32encode(bytes.fromhex(sha1_hex)).decode()


def encode_target_uri(url: str | None) -> str:
    """Percent-encode the URL, since the header value cannot contain whitespace or line breaks."""
    return quote(url or "about:blank", safe="%/:?#[]@!$&'()*+,;=")


def write_record(
    archive: BinaryIO,
    headers: Mapping[str, str],
    prefix: bytes,
    payload,
    chunk_bytes: int,
) -> None:
    """Append a record as a separate gzip member. Its content block is `prefix` followed by `payload`."""
    fields = {**headers, "Content-Length": len(prefix) + len(payload)}
    header_block = b"\r\n".join(
        [
            VERSION,
            *(f"{name}: {value}".encode() for name, value in fields.items()),
            b"",
            b"",
        ]
    )
    compressor = zlib.compressobj(level=1, wbits=GZIP_WBITS)
    archive.write(compressor.compress(header_block + prefix))
    for start in range(0, len(payload), chunk_bytes):
        archive.write(compressor.compress(payload[start : start + chunk_bytes]))
    archive.write(compressor.compress(RECORD_END) + compressor.flush())


def read_chunks(archive: BinaryIO, chunk_bytes: int) -> Iterator[PayloadChunk]:
    """Yield payload chunks from an uncompressed WARC stream. An empty payload yields one empty chunk.

    The payload of an HTTP message is its body. Raises ValueError on a truncated record or a response digest mismatch.
    """
    while line := archive.readline(MAX_HEADER_LINE_BYTES):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(
                f"A record must start with its version, not with {line[:40]!r}"
            )
        headers = _read_headers(archive)
        remaining_bytes = int(headers["content-length"])
        if headers.get("content-type", "").startswith("application/http"):
            while remaining_bytes and (
                line := archive.readline(min(remaining_bytes, MAX_HEADER_LINE_BYTES))
            ):
                remaining_bytes -= len(line)
                if not line.strip():
                    break
        yield from _read_payload(archive, headers, remaining_bytes, chunk_bytes)


def _read_headers(archive: BinaryIO) -> dict[str, str]:
    headers, name = {}, ""
    while (
        line := archive.readline(MAX_HEADER_LINE_BYTES).decode(errors="replace")
    ).strip():
        if line[0] in " \t" and name:
            headers[name] += f" {line.strip()}"
        else:
            name, _, value = line.partition(":")
            headers[name := name.strip().lower()] = value.strip()
    if not line or not headers.get("content-length", "").isdigit():
        raise ValueError("A record's header is cut off or has no length")
    return headers


def _read_payload(
    archive: BinaryIO, headers: Mapping[str, str], size: int, chunk_bytes: int
) -> Iterator[PayloadChunk]:
    digest = hashlib.sha1(usedforsecurity=False)
    for chunk_no, start in enumerate(range(0, max(size, 1), chunk_bytes)):
        stop = min(start + chunk_bytes, size)
        data = archive.read(stop - start)
        if len(data) < stop - start:
            raise ValueError(f"Record {headers.get('warc-record-id')} is cut off")
        digest.update(data)
        if stop == size and headers.get("warc-type") == "response":
            expected = headers.get("warc-payload-digest", "")
            if re.fullmatch(
                "sha1:[A-Z2-7]{32}", expected
            ) and expected != format_digest(digest.hexdigest()):
                raise ValueError(
                    f"Record {headers.get('warc-record-id')} doesn't match its digest"
                )
        yield PayloadChunk(
            headers, chunk_no, stop == size, data, stop, digest.hexdigest()
        )
