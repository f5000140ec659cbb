"""Build and parse individual WARC 1.1 records (Web ARChive format, ISO 28500)."""

import base64
import hashlib
import string
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"
GZIP_WBITS = zlib.MAX_WBITS | 16

# Standard profile URI for revisit records whose payload matches that of the referenced record.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}"
)
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 1 << 20


def payload_digest(payload: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest of the payload."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def build_page_record(page: Mapping, date: str) -> bytes:
    """Build a response record with the page's `payload`, or a revisit if `refers_to` is set."""
    payload = page["payload"]
    refers_to = page["refers_to"]
    block = (
        _HTTP_HEADER_TEMPLATE.format(len(payload)).encode()
        + _BLANK_LINE
        + (b"" if refers_to else payload)
    )
    fields = {
        "WARC-Type": REVISIT if refers_to else RESPONSE,
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", string.punctuation),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "WARC-Profile": refers_to and _REVISIT_PROFILE,
        "WARC-Refers-To": refers_to,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE
    )


def _fields(header: bytes) -> dict[str, str]:
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in lines}


def _read_header(stream: BinaryIO) -> bytes:
    header = b""
    while line := stream.readline(_READ_BYTES):
        header = (header + line).lstrip()
        if header and (not header.startswith(b"WARC/") or len(header) > _READ_BYTES):
            raise ValueError("A record does not begin with a WARC header")
        if header.endswith(_BLANK_LINE):
            return header
    if header:
        raise EOFError("The archive ends inside a header")
    return header


def gzip_members(
    stream: BinaryIO, level: int
) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the header fields and a separate gzip member per record of a decompressed stream."""
    while header := _read_header(stream):
        fields = _fields(header)
        if not fields.get("content-length", "").isdecimal():
            raise ValueError("A record has no Content-Length")
        compressor = zlib.compressobj(level, wbits=GZIP_WBITS)
        member_chunks = [compressor.compress(header)]
        remaining_bytes = int(fields["content-length"])
        while remaining_bytes:
            if not (chunk := stream.read(min(remaining_bytes, _READ_BYTES))):
                raise EOFError("The archive ends inside a record")
            member_chunks.append(compressor.compress(chunk))
            remaining_bytes -= len(chunk)
        yield fields, b"".join(
            [*member_chunks, compressor.compress(_BLANK_LINE), compressor.flush()]
        )


def parse_member(member: bytes) -> dict:
    """Parse a single-record gzip member into its header fields and payload."""
    header, _, body = zlib.decompress(member, GZIP_WBITS).partition(_BLANK_LINE)
    fields = _fields(header)
    payload = body[: int(fields["content-length"])]
    if fields.get("content-type", "").startswith("application/http"):
        payload = payload.partition(_BLANK_LINE)[2]
    return {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "refers_to": fields.get("warc-refers-to"),
        "url": fields.get("warc-target-uri"),
        "page_id": fields.get("warc-page-id"),
        "payload": payload,
        "payload_digest": payload_digest(payload),
    }
