"""Encode and parse individual records in the WARC 1.1 web archive format (ISO 28500)."""

import gzip
import io
import zlib
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO

LINE_END = b"\r\n"
RECORD_START = b"WARC/"

_GZIP_MAGIC = b"\x1f\x8b"
# Percent-encode line breaks and other control characters, which would terminate a header field.
_ESCAPES = {code: f"%{code:02X}" for code in [*range(0x20), 0x7F]}


class CorruptArchiveError(ValueError):
    """Raised when an archive is truncated or malformed."""


@dataclass(frozen=True)
class WarcRecord:
    """A record's header values, keyed by lowercase field name, and its content block."""

    fields: dict[str, list[str]]
    block: bytes

    def get(self, name: str) -> str | None:
        return self.fields[name][0] if name in self.fields else None

    def http_parts(self) -> tuple[bytes | None, bytes]:
        """Split the block into HTTP head and payload. The head is None for non-HTTP blocks."""
        if not (self.get("content-type") or "").startswith("application/http"):
            return None, self.block
        head, _, payload = self.block.partition(2 * LINE_END)
        return head, payload


def encode_fields(fields: Mapping[str, object]) -> bytes:
    """Encode fields as ``Name: value`` lines, skipping None values."""
    lines = (
        f"{name}: {text if (text := str(value)).isprintable() else text.translate(_ESCAPES)}\r\n"
        for name, value in fields.items()
        if value is not None
    )
    return "".join(lines).encode()


def gzip_member(content: bytes) -> bytes:
    return zlib.compress(content, level=1, wbits=31)


def encode_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Encode a record as its own gzip member, so a reader can start at any record."""
    header = encode_fields({**fields, "Content-Length": len(block)})
    return gzip_member(
        b"".join([b"WARC/1.1", LINE_END, header, LINE_END, block, 2 * LINE_END])
    )


def _read_fields(stream: BinaryIO) -> dict[str, list[str]]:
    fields: dict[str, list[str]] = {}
    values = [""]
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t":
            values[-1] = f"{values[-1]} {line.strip()}".strip()
        else:
            name, _, value = line.partition(":")
            values = fields.setdefault(name.lower(), [])
            values.append(value.strip(" \t"))
    return fields


class _ChainedStream(io.RawIOBase):
    """A readable stream that lazily consumes an iterable of byte chunks."""

    def __init__(self, chunks: Iterable[bytes]) -> None:
        self._pieces = filter(None, chunks)
        self._rest = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        chunk = self._rest or memoryview(next(self._pieces, b""))
        size = min(len(buffer), len(chunk))
        buffer[:size], self._rest = chunk[:size], chunk[size:]
        return size


def parse_records(archive: bytes | Iterable[bytes]) -> Iterator[WarcRecord]:
    """Yield records from an uncompressed or gzipped archive, given as bytes or byte chunks."""
    stream = io.BufferedReader(
        _ChainedStream([archive] if isinstance(archive, bytes) else archive)
    )
    if stream.peek().startswith(_GZIP_MAGIC):
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream))
    try:
        for line in stream:
            if line.isspace():
                continue
            if not line.startswith(RECORD_START):
                raise CorruptArchiveError(f"expected a record, found {line[:40]!r}")
            fields = _read_fields(stream)
            length = fields.get("content-length", [""])[0]
            if not length.isdecimal() or len(block := stream.read(int(length))) < int(
                length
            ):
                raise CorruptArchiveError(
                    f"a record does not have its stated length {length!r}"
                )
            yield WarcRecord(fields, block)
    except (EOFError, gzip.BadGzipFile, zlib.error) as error:
        raise CorruptArchiveError(str(error)) from error
