"""Parse and serialise WARC records as specified by ISO 28500."""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO

FIELDS_TYPE = "application/warc-fields"
HTTP_TYPE = "application/http"

_HEADER_TERMINATOR = re.compile(rb"\r?\n\r?\n")


@dataclass(frozen=True)
class Record:
    """A WARC record: multi-valued ``headers`` keyed by lowercase name, and a content ``block``."""

    headers: Mapping[str, list[str]]
    block: bytes

    def header(self, name: str) -> str | None:
        """Return the first value of a header, or None if it is missing."""
        return self.headers.get(name, [None])[0]

    def http_head_and_payload(self) -> tuple[str | None, bytes]:
        """Split an HTTP block into its head and raw body; return ``(None, block)`` if not HTTP."""
        if not self._has_type(HTTP_TYPE):
            return None, self.block
        head, *body = _HEADER_TERMINATOR.split(self.block, maxsplit=1)
        return head.decode(errors="replace"), b"".join(body)

    def fields(self) -> dict[str, str] | None:
        """Parse a ``warc-fields`` block, joining the values of repeated fields with newlines."""
        if not self._has_type(FIELDS_TYPE):
            return None
        parsed_fields = _parse_fields(self.block.splitlines())
        return {name: "\n".join(values) for name, values in parsed_fields.items()}

    def _has_type(self, content_type: str) -> bool:
        return (self.header("content-type") or "").lower().startswith(content_type)


def format_fields(fields: Mapping[str, object]) -> bytes:
    """Serialise fields as ``name: value`` lines, skipping None values."""
    lines = (
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return "".join(lines).encode()


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialise a complete WARC record, adding its ``Content-Length`` header."""
    header_bytes = format_fields({**headers, "Content-Length": len(block)})
    return b"".join([b"WARC/1.1\r\n", header_bytes, b"\r\n", block, b"\r\n\r\n"])


def parse_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield the records of an archive, raising on corrupt input instead of dropping records."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, found {line[:40]!r}")
        header_lines = []
        while (line := stream.readline()).rstrip(b"\r\n"):
            header_lines.append(line)
        headers = _parse_fields(header_lines)
        length = headers.get("content-length", [""])[0]
        block = stream.read(int(length)) if length.isdecimal() else None
        if block is None or len(block) < int(length):
            raise ValueError(f"record {headers.get('warc-record-id')} is cut short")
        yield Record(headers, block)


def _parse_fields(lines: list[bytes]) -> dict[str, list[str]]:
    fields: dict[str, list[str]] = {}
    values = [""]
    for line in lines:
        text = line.decode(errors="replace")
        if text.startswith((" ", "\t")):
            values[-1] = f"{values[-1]} {text.strip()}".strip()
        elif ":" in text:
            name, _, value = text.partition(":")
            values = fields.setdefault(name.strip().lower(), [])
            values.append(value.strip())
    return fields
