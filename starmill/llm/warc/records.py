"""WARC 1.1 records, compressed individually to allow random access by offset."""

import re
import uuid
import zlib
from collections.abc import Mapping
from dataclasses import dataclass
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"

# Constants of the WARC format (ISO 28500).
VERSION = "WARC/1.1"
LINE_END = "\r\n"
BLANK_LINE = b"\r\n\r\n"
SAME_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
HTTP_RESPONSE = "application/http; msgtype=response"
DIGEST_LABEL = "sha256:"

UNKNOWN_TARGET = "about:invalid"
UNSAFE_HEADER_PATTERN = re.compile(r"[\x00-\x20\x7f]")
GZIP_WBITS = 31
GZIP_LEVEL = 4


@dataclass(frozen=True)
class Capture:
    """The identity of a record: its page ID, URL and SHA-256 payload digest."""

    page_id: int | None
    url: str | None
    digest: str

    @property
    def target(self) -> str:
        """The header-safe target URI, with spaces and control characters percent-encoded."""
        return UNSAFE_HEADER_PATTERN.sub(
            lambda match: quote(match[0]), self.url or UNKNOWN_TARGET
        )

    def record_id(self, date: str) -> str:
        """Return a deterministic record ID, so a revisit can reference a record written by another task."""
        return _record_id(f"{date} {self.page_id} {self.digest} {self.target}")


@dataclass(frozen=True)
class Record:
    """A WARC record's header fields and content block. Fields set to None are omitted on write."""

    fields: Mapping[str, object]
    block: bytes

    @classmethod
    def file_info(cls, filename: str, date: str) -> "Record":
        """Build the `warcinfo` record that starts a WARC file."""
        fields = {
            "WARC-Type": "warcinfo",
            "WARC-Record-ID": _record_id(filename),
            "WARC-Date": date,
            "WARC-Filename": filename,
        }
        return cls(
            fields | {"Content-Type": "application/warc-fields"},
            b"software: starmill\r\n",
        )

    @classmethod
    def of_page(
        cls, capture: Capture, date: str, payload_size: int, content: bytes | Capture
    ) -> "Record":
        """Build a response record if `content` is the payload, or a revisit record if it is the original capture."""
        fields = {
            "WARC-Type": RESPONSE,
            "WARC-Record-ID": capture.record_id(date),
            "WARC-Date": date,
            "WARC-Target-URI": capture.target,
            "WARC-Payload-Digest": DIGEST_LABEL + capture.digest,
            "Page-ID": capture.page_id,
            "Content-Type": HTTP_RESPONSE,
        }
        http_header = _encode_header(
            "HTTP/1.1 200 OK",
            {
                "Content-Type": "text/html; charset=utf-8",
                "Content-Length": payload_size,
            },
        )
        if isinstance(content, bytes):
            return cls(fields, http_header + content)
        revisit_fields = {
            "WARC-Type": REVISIT,
            "WARC-Profile": SAME_PAYLOAD_PROFILE,
            "WARC-Refers-To": content.record_id(date),
            "WARC-Refers-To-Target-URI": content.target,
            "WARC-Refers-To-Date": date,
        }
        return cls(fields | revisit_fields, http_header)

    @classmethod
    def decompress(cls, member: bytes) -> "Record":
        """Parse a record from one gzip member. A corrupt member fails checksum validation."""
        header, _, body = zlib.decompress(member, GZIP_WBITS).partition(BLANK_LINE)
        fields = dict(
            line.split(": ", 1) for line in header.decode().split(LINE_END)[1:]
        )
        return cls(fields, body[: int(fields["Content-Length"])])

    def compress(self) -> bytes:
        """Serialize the record as one gzip member."""
        header = _encode_header(
            VERSION, {**self.fields, "Content-Length": len(self.block)}
        )
        return zlib.compress(header + self.block + BLANK_LINE, GZIP_LEVEL, GZIP_WBITS)

    @property
    def capture(self) -> Capture:
        """The capture metadata parsed from the headers of a response or revisit record."""
        page_id = self.fields.get("Page-ID")
        target = self.fields["WARC-Target-URI"]
        return Capture(
            None if page_id is None else int(page_id),
            None if target == UNKNOWN_TARGET else target,
            self.fields["WARC-Payload-Digest"].removeprefix(DIGEST_LABEL),
        )

    @property
    def payload(self) -> bytes:
        """The body of the HTTP response."""
        return self.block.partition(BLANK_LINE)[2]


def _record_id(name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _encode_header(first_line: str, fields: Mapping[str, object]) -> bytes:
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return LINE_END.join(lines).encode() + BLANK_LINE
