"""Build and parse WARC 1.1 (ISO 28500) records, each compressed as a separate gzip member."""

import base64
import hashlib
import string
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

# Custom extension headers, as permitted by the standard.
PAGE_ID_HEADER = "Linkledger-Page-ID"
REFERS_TO_PAGE_ID_HEADER = "Linkledger-Refers-To-Page-ID"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_LEVEL = 3
_READ_BYTES = 1 << 15


class Capture(NamedTuple):
    """Metadata identifying a fetched page."""

    page_id: int | None
    url: str | None
    payload_sha1: bytes

    @property
    def uri(self) -> str:
        """The URL, percent-encoded so that it is safe to use in a header line."""
        return quote(self.url, safe=string.punctuation) if self.url else "about:blank"

    @property
    def record_id(self) -> str:
        """A deterministic record id, so that a revisit can reference a response in another file."""
        return _record_id(f"{self.page_id} {self.uri} {self.payload_sha1.hex()}")


class Record(NamedTuple):
    """A parsed WARC record, with the offset and length of its gzip member in the file."""

    offset: int
    length: int
    fields: dict[str, str]
    block: bytes


def _record_id(name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _format_sha1(sha1: bytes) -> str:
    return f"sha1:{base64.b32encode(sha1).decode()}"


def compute_warc_digest(content: bytes) -> str:
    """Return the SHA-1 digest of ``content`` in WARC header format (``sha1:<base32>``)."""
    return _format_sha1(hashlib.sha1(content).digest())


def _build_gzip_member(headers: dict[str, object], block: bytes) -> bytes:
    headers = headers | {
        "WARC-Block-Digest": compute_warc_digest(block),
        "Content-Length": len(block),
    }
    header_lines = "".join(
        f"\r\n{name}: {value}" for name, value in headers.items() if value is not None
    )
    return zlib.compress(
        b"".join([b"WARC/1.1", header_lines.encode(), _BLANK_LINE, block, _BLANK_LINE]),
        _GZIP_LEVEL,
        _GZIP_WBITS,
    )


def build_warcinfo_record(file_name: str, date: str) -> bytes:
    """Build the ``warcinfo`` record written at the start of each file."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(f"{file_name} {date}"),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _build_gzip_member(
        headers, b"software: linkledger\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(
    page: Capture, payload: bytes, date: str, original: Capture | None
) -> bytes:
    """Build a response record, or a headers-only revisit record if an ``original`` with the same payload is given."""
    http_head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}"
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": page.record_id,
        "WARC-Date": date,
        "WARC-Target-URI": page.uri,
        "WARC-Payload-Digest": _format_sha1(page.payload_sha1),
        "Content-Type": "application/http; msgtype=response",
        PAGE_ID_HEADER: page.page_id,
    }
    if original is None:
        return _build_gzip_member(headers, http_head.encode() + _BLANK_LINE + payload)
    revisit_headers = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": original.record_id,
        "WARC-Refers-To-Target-URI": original.uri,
        "WARC-Refers-To-Date": date,
        REFERS_TO_PAGE_ID_HEADER: original.page_id,
    }
    return _build_gzip_member(
        headers | revisit_headers, http_head.encode() + _BLANK_LINE
    )


def split_message(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC or HTTP message into its headers and body."""
    head, _, body = message.partition(_BLANK_LINE)
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:]), body


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield the records of a WARC file. Raise ``ValueError`` on truncation or a length or digest mismatch."""
    offset, pending = 0, b""
    while pending := pending or stream.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        parts = []
        length = 0
        while not decompressor.eof:
            if not (compressed := pending or stream.read(_READ_BYTES)):
                raise ValueError(f"The record at byte {offset} is cut off.")
            parts.append(decompressor.decompress(compressed))
            pending = decompressor.unused_data
            length += len(compressed) - len(pending)
        headers, body = split_message(b"".join(parts))
        block = body.removesuffix(_BLANK_LINE)
        if (
            len(block) != int(headers["Content-Length"])
            or compute_warc_digest(block) != headers["WARC-Block-Digest"]
        ):
            raise ValueError(
                f"The record at byte {offset} does not match its length or digest."
            )
        yield Record(offset, length, headers, block)
        offset += length
