"""Serialize and parse individual WARC 1.1 records and the HTTP responses they contain."""

import io
import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from uuid import NAMESPACE_URL, uuid5

CRLF = b"\r\n"
HTTP_HEAD = (
    b"HTTP/1.1 200 OK\r\n"
    b"Content-Type: text/html; charset=utf-8\r\n"
    b"Transfer-Encoding: chunked\r\n\r\n"
)

_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\n]*)?\r?\n")
_LINE_END = re.compile(rb"\r?\n")
_READ_BYTES = 2**24


class FormatError(ValueError):
    """Raised when the input is not valid WARC or HTTP."""


def encode_chunked(payload: bytes, chunk_bytes: int) -> bytes:
    """Encode a payload with chunked transfer encoding."""
    chunks = [
        payload[pos : pos + chunk_bytes] for pos in range(0, len(payload), chunk_bytes)
    ]
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])


def decode_chunked(body: bytes) -> bytes:
    """Decode a body in chunked transfer encoding, skipping chunk extensions and trailers."""
    chunks, pos = [], 0
    while header := _CHUNK_SIZE.match(body, pos):
        size = int(header[1], 16)
        if size == 0:
            return b"".join(chunks)
        end = header.end() + size
        if end > len(body) or not (terminator := _LINE_END.match(body, end)):
            break
        chunks.append(body[header.end() : end])
        pos = terminator.end()
    raise FormatError("broken chunk framing")


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    """Read headers up to the next empty line, keyed by lowercase name. Folded lines are joined."""
    fields, name = {}, None
    while line := stream.readline(_READ_BYTES).rstrip(CRLF).decode(errors="replace"):
        if name and line[0] in " \t":
            fields[name] = f"{fields[name]} {line.strip()}".lstrip()
        else:
            name, _, value = line.partition(":")
            name = name.strip().lower()
            fields[name] = value.strip(" \t")
    return fields


def http_payload(block: bytes) -> bytes:
    """Return an HTTP message's body, de-chunked but with its content encoding left intact."""
    stream = io.BytesIO(block)
    stream.readline()
    is_chunked = (
        _read_fields(stream).get("transfer-encoding", "").lower().endswith("chunked")
    )
    return decode_chunked(stream.read()) if is_chunked else stream.read()


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize one record, omitting fields whose value is None."""
    fields = {**fields, "Content-Length": len(block)}
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header.encode(), block)


def format_segments(
    fields: Mapping[str, object], block: bytes, max_bytes: int
) -> Iterator[bytes]:
    """Serialize a record, adding continuation records if its block exceeds ``max_bytes``."""
    first_fields = {
        **fields,
        "WARC-Segment-Number": 1 if len(block) > max_bytes else None,
    }
    yield format_record(first_fields, block[:max_bytes])
    origin_id = fields["WARC-Record-ID"]
    for number, start in enumerate(range(max_bytes, len(block), max_bytes), 2):
        continuation = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": f"<{uuid5(NAMESPACE_URL, f'{origin_id}{number}').urn}>",
            "WARC-Date": fields["WARC-Date"],
            "WARC-Target-URI": fields["WARC-Target-URI"],
            "WARC-Segment-Origin-ID": origin_id,
            "WARC-Segment-Number": number,
            "WARC-Segment-Total-Length": (
                len(block) if start + max_bytes >= len(block) else None
            ),
        }
        yield format_record(continuation, block[start : start + max_bytes])


def parse_int_field(fields: Mapping[str, str], name: str) -> int | None:
    """Parse a field as a 64-bit integer, returning None if it is missing or invalid."""
    value = fields.get(name, "")
    if re.fullmatch("-?[0-9]{1,19}", value) and -(2**63) <= int(value) < 2**63:
        return int(value)
    return None


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the fields and block of each record in a stream, with only one record in memory."""
    while line := stream.readline(_READ_BYTES):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise FormatError("no record starts here")
        fields = _read_fields(stream)
        remaining = parse_int_field(fields, "content-length")
        chunks = []
        if remaining is None or remaining < 0:
            raise FormatError("a record has no length")
        # Read in bounded chunks so that a corrupt Content-Length cannot force a huge allocation.
        while remaining and (chunk := stream.read(min(remaining, _READ_BYTES))):
            chunks.append(chunk)
            remaining -= len(chunk)
        if remaining:
            raise FormatError("the last record is cut off")
        yield fields, b"".join(chunks)
