"""Serialize and parse WARC 1.1 ``response`` and ``revisit`` records."""

from __future__ import annotations

import base64
import hashlib
import string
import uuid
from datetime import UTC, datetime
from urllib.parse import quote

# The standard WARC revisit profile for a payload that is stored in another record.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
PLACEHOLDER_URL = "about:blank"

#: The fields that :func:`parse_record` returns.
RECORD_SCHEMA = (
    "record_id string, record_type string, page_id long, url string, payload_digest string,"
    " refers_to_record string, payload binary"
)

_DOUBLE_CRLF = b"\r\n\r\n"


def record_id(key: bytes) -> str:
    """Return the deterministic record id (a UUIDv5 URN) for a document key."""
    return uuid.uuid5(uuid.NAMESPACE_URL, key).urn


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in uppercase Base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(
    key: bytes,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    captured_at: datetime,
    original_key: bytes | None,
) -> bytes:
    """Serialize a response, or a revisit with only the HTTP headers if ``original_key`` is set."""
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if original_key else payload
    )
    fields = {
        "WARC-Type": "revisit" if original_key else "response",
        "WARC-Record-ID": f"<{record_id(key)}>",
        "WARC-Date": f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": quote(url or PLACEHOLDER_URL, safe=string.punctuation),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "WARC-Profile": original_key and IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": original_key and f"<{record_id(original_key)}>",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _format_headers("WARC/1.1", fields) + block + _DOUBLE_CRLF


def parse_record(record: bytes) -> dict[str, object]:
    """Parse one complete record, validating its length and, for a response, its payload digest."""
    header, _, body = record.partition(_DOUBLE_CRLF)
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    identifier = fields["WARC-Record-ID"].strip("<>")
    size = int(fields["Content-Length"])
    if not version.startswith("WARC/") or body[size:] != _DOUBLE_CRLF:
        raise ValueError(f"Record {identifier} is not whole")
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    payload = (
        body[:size].partition(_DOUBLE_CRLF)[2]
        if fields["WARC-Type"] == "response"
        else None
    )
    if payload is not None and payload_digest(payload) != digest:
        raise ValueError(
            f"The payload of record {identifier} does not match its digest"
        )
    return {
        "record_id": identifier,
        "record_type": fields["WARC-Type"],
        "page_id": int(fields["Page-ID"]) if "Page-ID" in fields else None,
        "url": fields["WARC-Target-URI"],
        "payload_digest": digest,
        "refers_to_record": fields.get("WARC-Refers-To", "").strip("<>") or None,
        "payload": payload,
    }


def _format_headers(start_line: str, fields: dict[str, object]) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([start_line, *lines]).encode() + _DOUBLE_CRLF
