"""Build and parse WARC 1.1 records (ISO 28500) whose content block is an HTTP response."""

import base64
import hashlib
import re
from collections.abc import Mapping
from typing import NamedTuple

IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_VERSIONS = (b"WARC/1.0", b"WARC/1.1")
_MANDATORY_FIELDS = ("warc-record-id", "content-length", "warc-date", "warc-type")
_MANDATORY_FIELDS_BY_TYPE = {
    "response": ("warc-target-uri",),
    "resource": ("warc-target-uri",),
    "request": ("warc-target-uri",),
    "revisit": ("warc-target-uri", "warc-profile"),
}
_BLANK_LINE = b"\r\n\r\n"
_FIELD_PATTERN = re.compile(r"([!#-'*+.0-9A-Z^-z|~-]+):(.*)", re.DOTALL)
_DATE_PATTERN = re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?")


class WarcError(ValueError):
    """Raised when a WARC archive is malformed."""


class Record(NamedTuple):
    """A parsed WARC record. Header names are lowercase, and the raw payload retains any content encoding."""

    headers: dict[str, str]
    http_headers: dict[str, str]
    payload: bytes


def _build_header(first_line: str, fields: Mapping[str, object]) -> bytes:
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _format_digest(sha1: bytes) -> str:
    return "sha1:" + base64.b32encode(sha1).decode()


def build_record(
    fields: Mapping[str, object], payload_length: int, payload_sha1: bytes, body: bytes
) -> bytes:
    """Serialize an HTML response as a WARC record.

    For a revisit record, ``body`` is empty, but the length and digest still describe the full payload.
    """
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": payload_length,
    }
    block = _build_header("HTTP/1.1 200 OK", http_headers) + body
    block_fields = {
        "WARC-Payload-Digest": _format_digest(payload_sha1),
        "WARC-Block-Digest": _format_digest(hashlib.sha1(block).digest()),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _build_header("WARC/1.1", {**fields, **block_fields}) + block + _BLANK_LINE


def decode_digest(labelled_digest: str) -> tuple[str, bytes] | None:
    """Decode a Base16 or Base32 digest into (algorithm, bytes). Return None if the algorithm is unsupported."""
    label, _, value = labelled_digest.partition(":")
    algorithm = label.lower().replace("-", "")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    try:
        if len(value) == 2 * hashlib.new(algorithm).digest_size and "=" not in value:
            return algorithm, bytes.fromhex(value)
        return algorithm, base64.b32decode(
            value + "=" * (-len(value) % 8), casefold=True
        )
    except ValueError as error:
        raise WarcError(f"unreadable digest {labelled_digest!r}") from error


def _check_digest(headers: Mapping[str, str], header_name: str, content: bytes) -> None:
    digest = decode_digest(headers.get(header_name, ""))
    if digest and hashlib.new(digest[0], content).digest() != digest[1]:
        raise WarcError(f"{header_name} doesn't match")


def _parse_fields(header_lines: bytes, strict: bool) -> dict[str, str]:
    fields = {}
    for line in re.sub(r"\r\n[ \t]+", " ", header_lines.decode(errors="replace")).split(
        "\r\n"
    ):
        if match := _FIELD_PATTERN.fullmatch(line):
            name = match[1].lower()
            value = match[2].strip(" \t")
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
        elif strict:
            raise WarcError(f"malformed header line {line[:60]!r}")
    return fields


def parse_record(data: bytes) -> Record:
    """Parse exactly one record and validate its version, mandatory fields, date, length, terminator and digests."""
    raw_header, separator, remainder = data.partition(_BLANK_LINE)
    version, _, header_lines = raw_header.partition(b"\r\n")
    if version not in _VERSIONS or not separator:
        raise WarcError(f"no WARC header, but {version[:20]!r}")
    headers = _parse_fields(header_lines, strict=True)
    required = _MANDATORY_FIELDS + _MANDATORY_FIELDS_BY_TYPE.get(
        headers.get("warc-type"), ()
    )
    if missing := [name for name in required if not headers.get(name)]:
        raise WarcError(f"missing {', '.join(missing)}")
    if not _DATE_PATTERN.fullmatch(headers["warc-date"]):
        raise WarcError(f"malformed warc-date {headers['warc-date']!r}")
    if not remainder.endswith(_BLANK_LINE):
        raise WarcError("the record doesn't end with two line breaks")
    block = remainder[: -len(_BLANK_LINE)]
    if headers["content-length"].lstrip("0") != str(len(block)).lstrip("0"):
        raise WarcError(
            f"content-length is {headers['content-length']}, but the block has {len(block)} bytes"
        )
    _check_digest(headers, "warc-block-digest", block)

    http_headers, payload = {}, block
    if headers.get("content-type", "").lower().startswith("application/http"):
        raw_http_header, _, payload = block.partition(_BLANK_LINE)
        http_headers = _parse_fields(
            raw_http_header.partition(b"\r\n")[2], strict=False
        )
    if (
        headers["warc-type"] != "revisit"
        and not {"warc-truncated", "warc-segment-number"} & headers.keys()
    ):
        _check_digest(headers, "warc-payload-digest", payload)
    return Record(headers, http_headers, payload)
