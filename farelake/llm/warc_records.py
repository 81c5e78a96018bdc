"""Serialize and parse individual WARC 1.1 records."""

import base64
import hashlib
import string
import uuid
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
NO_URL = "about:blank"


def payload_digest(payload: bytes) -> str:
    """Return the SHA-1 digest in uppercase base32, the conventional encoding for web archives."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def target_uri(url: str | None) -> str:
    """Percent-encode spaces, control characters and non-ASCII characters so the URL is safe in a header line."""
    return quote(url or NO_URL, safe=string.punctuation)


def format_record(
    page_id: int | None, uri: str, date: str, payload: bytes, refers_to: int | None
) -> bytes:
    """Serialize a response record, or a revisit record if `refers_to` identifies a page with the same payload."""
    digest = payload_digest(payload)
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    is_revisit = refers_to is not None
    block = http_header.encode() + (b"" if is_revisit else payload)
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": _record_id(refers_to, digest) if is_revisit else None,
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"WARC/1.1\r\n{header}\r\n".encode() + block + b"\r\n\r\n"


def parse_records(stream: BinaryIO) -> Iterator[dict]:
    """Yield all records in a stream. Raise ValueError on a malformed or truncated record, or a SHA-1 mismatch."""
    for line in stream:
        if line.isspace():
            continue
        fields = _parse_headers(stream) if line.startswith(b"WARC/") else {}
        if "content-length" not in fields:
            raise ValueError(f"No WARC record starts with {line[:40]!r}.")
        block = stream.read(int(fields["content-length"]))
        if len(block) < int(fields["content-length"]):
            raise ValueError(f"The record {fields.get('warc-record-id')} is cut off.")
        yield _parse_record(fields, block)


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}:{digest}').urn}>"


def _parse_headers(stream: BinaryIO) -> dict[str, str]:
    fields, name = {}, ""
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and name:
            fields[name] += " " + line.strip()
        else:
            raw_name, _, value = line.partition(":")
            name = raw_name.lower()
            fields[name] = value.strip()
    return fields


def _parse_record(fields: dict[str, str], block: bytes) -> dict:
    is_http = fields.get("content-type", "").startswith("application/http")
    payload = block.partition(b"\r\n\r\n")[2] if is_http else block
    algorithm, _, expected_digest = fields.get("warc-payload-digest", "").partition(":")
    expected_digest = (
        expected_digest.upper()
        if algorithm.lower() == "sha1" and len(expected_digest) == 32
        else None
    )
    is_revisit = fields.get("warc-type") == "revisit"
    digest = expected_digest if is_revisit else payload_digest(payload)
    if expected_digest not in (None, digest):
        raise ValueError(
            f"The payload of {fields.get('warc-record-id')} does not match its digest."
        )
    return {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "page_id": int(fields["page-id"]) if "page-id" in fields else None,
        "url": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "refers_to_record": fields.get("warc-refers-to"),
        "payload_digest": digest,
        "payload": None if is_revisit else payload,
    }
