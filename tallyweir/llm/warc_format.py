"""The framing of WARC records (ISO 28500), and files that tasks stream from and to."""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

from pyarrow.fs import FileSystem

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_BLANK_LINE = b"\r\n\r\n"
_MAX_LINE_BYTES = 1 << 24
_UNSAFE_FIELD_CHARS = re.compile(r"[\x00-\x20\x7f]")


class WarcRecord(NamedTuple):
    """A record's named fields in their order, and its content block."""

    fields: list[tuple[str, str]]
    block: bytes
    version: str = "WARC/1.1"

    def field(self, name: str) -> str | None:
        """The first value of a field, whatever the case of its name."""
        name = name.lower()
        return next(
            (value for found, value in self.fields if found.lower() == name), None
        )

    def payload_start(self) -> int:
        """Where the payload begins in the block: after the HTTP head, if the block is an HTTP message."""
        if not (self.field("Content-Type") or "").startswith("application/http"):
            return 0
        head_end = self.block.find(_BLANK_LINE)
        return len(self.block) if head_end < 0 else head_end + len(_BLANK_LINE)

    def to_bytes(self) -> bytes:
        """The record as it stands in an uncompressed archive."""
        head = "\r\n".join(
            [self.version, *(f"{name}: {value}" for name, value in self.fields)]
        )
        return b"".join(
            [
                head.encode(errors="surrogateescape"),
                _BLANK_LINE,
                self.block,
                _BLANK_LINE,
            ]
        )


def build_response_record(
    record_id: str, date: str, page_id: object, url: str | None, payload: bytes
) -> WarcRecord:
    """An HTML page as an HTTP response. Spaces and control characters in the URL are percent-encoded."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}"
    block = head.encode() + _BLANK_LINE + payload
    given = {"WARC-Target-URI": url or "about:blank", "Page-ID": page_id}
    fields = [
        ("WARC-Type", "response"),
        ("WARC-Record-ID", record_id),
        ("WARC-Date", date),
        *[
            (name, _percent_encode(str(value)))
            for name, value in given.items()
            if value is not None
        ],
        ("WARC-Payload-Digest", f"sha256:{hashlib.sha256(payload).hexdigest()}"),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    return WarcRecord(fields, block)


def _percent_encode(value: str) -> str:
    return _UNSAFE_FIELD_CHARS.sub(lambda found: quote(found[0]), value)


def to_revisit_record(response: WarcRecord, refers_to: str) -> WarcRecord:
    """The same capture without its payload, which the record ``refers_to`` holds."""
    head = response.block[: response.payload_start()]
    outdated = ("warc-type", "warc-block-digest", "content-length")
    fields = [
        ("WARC-Type", "revisit"),
        *[field for field in response.fields if field[0].lower() not in outdated],
        ("WARC-Profile", REVISIT_PROFILE),
        ("WARC-Refers-To", refers_to),
        ("Content-Length", str(len(head))),
    ]
    return WarcRecord(fields, head, response.version)


def parse_records(stream: BinaryIO) -> Iterator[WarcRecord]:
    """The records of an uncompressed stream, one at a time. Broken framing raises ``ValueError``."""
    while first_line := stream.readline(_MAX_LINE_BYTES):
        if not first_line.strip():
            continue
        if not first_line.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, found {first_line[:40]!r}")
        fields = []
        while (
            line := stream.readline(_MAX_LINE_BYTES)
            .rstrip(b"\r\n")
            .decode(errors="surrogateescape")
        ):
            if line[0] in " \t" and fields:
                fields[-1] = (fields[-1][0], f"{fields[-1][1]} {line.strip()}")
            else:
                name, _, value = line.partition(":")
                fields.append((name, value.strip(" \t")))
        record = WarcRecord(fields, b"", first_line.strip().decode())
        length = record.field("Content-Length") or ""
        if not length.isdecimal():
            raise ValueError("a record has no valid Content-Length")
        block = stream.read(int(length))
        if len(block) < int(length):
            raise ValueError("the last record is cut off")
        yield record._replace(block=block)


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    scheme_and_host, place = re.fullmatch(r"([^:/]+:(?://[^/]*)?)(.*)", path).groups()
    return FileSystem.from_uri(scheme_and_host + quote(place))


def open_file(path: str) -> BinaryIO:
    """Open a path with a scheme, such as ``hdfs:`` or ``file:``, for reading and seeking."""
    system, place = _resolve_filesystem(path)
    return system.open_input_file(place)


@contextmanager
def create_file(path: str) -> Iterator[BinaryIO]:
    """Write under a hidden name and rename at the end, so that a lost task never leaves half a file in sight."""
    system, place = _resolve_filesystem(path)
    folder = place.rpartition("/")[0]
    hidden = f"{folder}/.{uuid.uuid4().hex}.partial"
    system.create_dir(folder)
    with system.open_output_stream(
        hidden, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    system.move(hidden, place)
