"""Serialize and parse individual WARC 1.1 (ISO 28500) records."""

from base64 import b32decode, b32encode
from collections.abc import Iterator
from hashlib import sha1
from io import BytesIO
from typing import BinaryIO
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Punctuation allowed in a URI without percent-encoding.
_URI_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="


class DamagedArchive(ValueError):
    """Raised when an archive's contents do not match its headers or manifest."""


def build_page_record(page: dict, occurrence: int, date: str) -> bytes:
    """Build a page's response record, or a revisit record if it has an `original`. All headers are synthesized.

    A revisit keeps the HTTP headers, including the payload length. Record ids are derived from the page keys.
    """
    payload = page["payload"]
    original = page["original"]
    http_head = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(page["key"], occurrence),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(page),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": _compute_digest(payload),
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(original["key"], 0),
            "WARC-Refers-To-Target-URI": _encode_target_uri(original),
            "WARC-Refers-To-Date": date,
            "WARC-Refers-To-Page-ID": original["page_id"],
        }
    return _serialize_record(headers, http_head if original else http_head + payload)


def build_warcinfo_record(file_label: str, date: str) -> bytes:
    """Build the warcinfo record written at the start of each file."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_record_id(file_label, 0),
        "WARC-Date": date,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        headers, b"software: tillshift\r\nformat: WARC File Format 1.1\r\n"
    )


def read_pages(stream: BinaryIO) -> Iterator[dict]:
    """Yield the response and revisit records from an uncompressed stream, verifying their block digests."""
    while version := stream.readline():
        headers = _read_headers(stream)
        block = stream.read(int(headers.get("content-length", 0)))
        expected_digest = headers.get("warc-block-digest", "")
        digest_mismatch = expected_digest.startswith(
            "sha1:"
        ) and expected_digest != _compute_digest(block)
        if (
            not version.startswith(b"WARC/1.")
            or stream.read(4) != b"\r\n\r\n"
            or digest_mismatch
        ):
            raise DamagedArchive(
                f"record {headers.get('warc-record-id')} is cut off or altered"
            )
        if headers["warc-type"] in ("response", "revisit"):
            yield _parse_page(headers, BytesIO(block))


def _parse_page(headers: dict[str, str], http_message: BinaryIO) -> dict:
    http_message.readline()
    content_length = _parse_optional_int(
        _read_headers(http_message).get("content-length")
    )
    payload = http_message.read() if headers["warc-type"] == "response" else None
    algorithm, _, digest = headers.get("warc-payload-digest", "").partition(":")
    return {
        "page_id": _parse_optional_int(headers.get("warc-page-id")),
        "url": headers.get("warc-target-uri"),
        "record_id": headers["warc-record-id"],
        "record_type": headers["warc-type"],
        "refers_to": _parse_optional_int(headers.get("warc-refers-to-page-id")),
        "refers_to_record": headers.get("warc-refers-to"),
        "payload_bytes": content_length if payload is None else len(payload),
        "payload_digest": b32decode(digest).hex() if algorithm == "sha1" else None,
        "payload": payload,
    }


def _serialize_record(headers: dict, block: bytes) -> bytes:
    headers = headers | {
        "WARC-Block-Digest": _compute_digest(block),
        "Content-Length": len(block),
    }
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (lines.encode(), block)


def _read_headers(stream: BinaryIO) -> dict[str, str]:
    headers = {}
    while line := stream.readline().strip():
        name, _, value = line.decode(errors="replace").partition(":")
        headers[name.lower()] = value.strip()
    return headers


def _compute_digest(data: bytes) -> str:
    return "sha1:" + b32encode(sha1(data).digest()).decode()


def _make_record_id(key: str, occurrence: int) -> str:
    return f"<{uuid5(NAMESPACE_URL, f'{key} {occurrence}').urn}>"


def _encode_target_uri(page: dict) -> str:
    return quote(page["url"], _URI_SAFE_CHARS) if page["url"] else "about:blank"


def _parse_optional_int(text: str | None) -> int | None:
    return None if text is None else int(text)
