"""Build and parse WARC 1.1 (ISO 28500) records, each an independently readable gzip member."""

import base64
import re
import uuid
import zlib
from collections.abc import Mapping
from urllib.parse import quote

RESPONSE = "response"
REVISIT = "revisit"

# Extension fields linking a record to its source row, and a revisit to its response's row.
PAGE_ID = "Page-ID"
REFERS_TO_PAGE_ID = "Refers-To-Page-ID"

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_UNKNOWN_URI = "about:blank"
_UNSAFE_URI_CHARS = re.compile(r"[\x00-\x20\x7f]")
_HEADER_TERMINATOR = b"\r\n\r\n"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_COMPRESSION_LEVEL = 3


def encode_target_uri(url: str | None) -> str:
    """Percent-encode whitespace and control characters so the URL is safe to use in a header."""
    return (
        _UNSAFE_URI_CHARS.sub(lambda match: quote(match[0]), url)
        if url
        else _UNKNOWN_URI
    )


def encode_base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def build_warcinfo_record(file_name: str, date: str) -> bytes:
    """Build the ``warcinfo`` record written at the start of each archive."""
    fields = {"WARC-Filename": file_name, "Content-Type": "application/warc-fields"}
    block = b"software: shelfcast\r\nformat: WARC File Format 1.1\r\n"
    return _record("warcinfo", date, fields, block)


def response(
    page_id: int | None, uri: str, date: str, digest: str, payload: bytes
) -> bytes:
    block = _HTTP_HEADER_TEMPLATE % len(payload) + payload
    return _record(RESPONSE, date, _build_page_headers(page_id, uri, digest), block)


def revisit(
    page_id: int | None,
    uri: str,
    date: str,
    digest: str,
    payload_size: int,
    original: tuple[int, str],
) -> bytes:
    """Build a revisit record that omits the payload and references the ``original`` id and URI."""
    fields = _build_page_headers(page_id, uri, digest) | {
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Truncated": "length",
        "WARC-Refers-To-Target-URI": original[1],
        "WARC-Refers-To-Date": date,
        REFERS_TO_PAGE_ID: original[0],
    }
    return _record(REVISIT, date, fields, _HTTP_HEADER_TEMPLATE % payload_size)


def parse(member: bytes | memoryview) -> tuple[dict[str, str], bytes]:
    """Parse a response or revisit into its header fields and HTTP body. Raise if it is corrupt."""
    header, _, rest = zlib.decompress(member, _GZIP_WBITS).partition(_HEADER_TERMINATOR)
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    length = int(fields["Content-Length"])
    if not version.startswith("WARC/") or rest[length:] != _HEADER_TERMINATOR:
        raise ValueError("these bytes are not one whole WARC record")
    return (
        fields,
        rest[rest.index(_HEADER_TERMINATOR) + len(_HEADER_TERMINATOR) : length],
    )


def _build_page_headers(
    page_id: int | None, uri: str, digest: str
) -> dict[str, object]:
    return {
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        PAGE_ID: page_id,
    }


def _record(
    record_type: str, date: str, fields: Mapping[str, object], block: bytes
) -> bytes:
    header_fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": date,
    }
    header_fields |= {**fields, "Content-Length": len(block)}
    lines = [
        f"{name}: {value}" for name, value in header_fields.items() if value is not None
    ]
    header = "\r\n".join(["WARC/1.1", *lines]).encode()
    compressor = zlib.compressobj(_COMPRESSION_LEVEL, wbits=_GZIP_WBITS)
    return (
        compressor.compress(
            b"".join((header, _HEADER_TERMINATOR, block, _HEADER_TERMINATOR))
        )
        + compressor.flush()
    )
