"""Parsing and serialisation of WARC 1.1 records (ISO 28500)."""

from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

_CRLF = b"\r\n"
_READ_CHUNK_BYTES = 1024 * 1024


class CorruptArchiveError(ValueError):
    """Raised when the next record in a stream is malformed or truncated."""


class Record(NamedTuple):
    """A WARC record. ``head`` holds the raw version line, header fields and terminating blank line."""

    head: bytes
    block: bytes

    @classmethod
    def of(cls, fields: Mapping[str, object], block: bytes) -> "Record":
        """Build a record, omitting any ``fields`` whose value is ``None``."""
        header_lines = [
            f"{name}: {value}" for name, value in fields.items() if value is not None
        ]
        return cls(
            "\r\n".join(
                ["WARC/1.1", *header_lines, f"Content-Length: {len(block)}", "", ""]
            ).encode(),
            block,
        )

    def __bytes__(self) -> bytes:
        return self.head + self.block + 2 * _CRLF

    def fields(self) -> dict[str, str]:
        """Return the header fields keyed by lowercase name, unfolding indented continuation lines."""
        unfolded = (
            self.head.decode(errors="replace")
            .replace("\r\n", "\n")
            .replace("\n ", " ")
            .replace("\n\t", " ")
        )
        split_lines = (line.partition(":") for line in unfolded.split("\n")[1:])
        return {
            name.strip().lower(): value.strip()
            for name, colon, value in split_lines
            if colon
        }


def _read_header(stream: BinaryIO) -> bytes:
    """Read a header of any length, validating each line's prefix to reject corrupt input before it exhausts memory."""
    while (line := stream.readline(_READ_CHUNK_BYTES)) in (_CRLF, b"\n"):
        pass
    if line and not line.startswith(b"WARC/"):
        raise CorruptArchiveError("no record starts here")
    header = bytearray(line)
    while header and (line := stream.readline(_READ_CHUNK_BYTES)) not in (_CRLF, b"\n"):
        if b":" not in line and not line.startswith((b" ", b"\t")):
            raise CorruptArchiveError("a header does not end")
        header += line if line.endswith(b"\n") else line + stream.readline()
    return bytes(header + line)


def read_stream(stream: BinaryIO) -> Iterator[tuple[Record, dict[str, str]]]:
    """Lazily yield each record and its fields from a decompressed archive, framed only by ``Content-Length``."""
    while header := _read_header(stream):
        fields = Record(header, b"").fields()
        if not fields.get("content-length", "").isdecimal():
            raise CorruptArchiveError("a record has no length")
        block = bytearray()
        length = int(fields["content-length"])
        while len(block) < length:
            if not (chunk := stream.read(min(_READ_CHUNK_BYTES, length - len(block)))):
                raise CorruptArchiveError("a record is cut short")
            block += chunk
        yield Record(header, bytes(block)), fields
