"""WARC 1.1 (ISO 28500) response and revisit records, each stored as a separate gzip member."""

from __future__ import annotations

import base64
import gzip
import hashlib
import string
import uuid
from typing import NamedTuple
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_BLANK_LINE = b"\r\n\r\n"
_COMPRESSION_LEVEL = 3


class Record(NamedTuple):
    """An archived page. A revisit record omits the payload but keeps the original's size and digest."""

    page_id: int | None
    target_uri: str
    record_type: str
    refers_to: int | None
    payload_bytes: int
    payload_digest: str
    payload: bytes | None


def compute_payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_record(
    page_id: int | None, url: str | None, payload: bytes, refers_to: int | None
) -> Record:
    """Build a record, percent-encoding header-unsafe URL characters. A missing URL defaults to `about:blank`."""
    uri = quote(url or "about:blank", safe=string.punctuation)
    record_type, stored_payload = (
        (RESPONSE, payload) if refers_to is None else (REVISIT, None)
    )
    return Record(
        page_id,
        uri,
        record_type,
        refers_to,
        len(payload),
        compute_payload_digest(payload),
        stored_payload,
    )


def serialize(record: Record, date: str) -> bytes:
    block = _HTTP_HEADER % record.payload_bytes + (record.payload or b"")
    fields = {
        "WARC-Type": record.record_type,
        "WARC-Record-ID": _record_id(record.page_id, record.payload_digest),
        "WARC-Date": date,
        "WARC-Target-URI": record.target_uri,
        "WARC-Payload-Digest": f"sha1:{record.payload_digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
        "Page-ID": record.page_id,
    }
    if record.record_type == REVISIT:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = _record_id(record.refers_to, record.payload_digest)
        fields["Refers-To-Page-ID"] = record.refers_to
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return gzip.compress(
        "\r\n".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE,
        _COMPRESSION_LEVEL,
        mtime=0,
    )


def parse(member: bytes) -> Record:
    """Parse one record. Raises `ValueError` if the payload does not match its declared size or digest."""
    header, _, rest = gzip.decompress(member).partition(_BLANK_LINE)
    fields = _fields(header)
    http_header, _, body = rest[: int(fields["content-length"])].partition(_BLANK_LINE)
    size = int(_fields(http_header)["content-length"])
    digest = fields["warc-payload-digest"].removeprefix("sha1:")
    payload = None if fields["warc-type"] == REVISIT else body
    if payload is not None and (len(payload), compute_payload_digest(payload)) != (
        size,
        digest,
    ):
        raise ValueError(f"The payload of record {fields['warc-record-id']} is damaged")
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("page-id", "refers-to-page-id")
    )
    return Record(
        page_id,
        fields["warc-target-uri"],
        fields["warc-type"],
        refers_to,
        size,
        digest,
        payload,
    )


def _fields(header: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in header.decode().split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in lines}


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}:{digest}').urn}>"
