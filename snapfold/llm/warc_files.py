"""Read and rewrite individual WARC files (ISO 28500) within a task, one record at a time."""

import gzip
import json
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem

INDEX_SUFFIX = ".idx"
RECORD_END = b"\r\n\r\n"

_MAX_HEADER_BYTES = 1 << 24
_BUFFER_BYTES = 1 << 20


class CorruptArchiveError(ValueError):
    """Raised when an archive is truncated or contains data other than WARC records."""


class WarcRecord(NamedTuple):
    """A record's raw header, its fields keyed by lowercase name, and its content block."""

    header: bytes
    fields: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The content block with any HTTP status line and headers removed."""
        if self.fields.get("content-type", "").lower().startswith("application/http"):
            return self.block.partition(b"\r\n\r\n")[2]
        return self.block


def read_records(stream: BinaryIO) -> Iterator[WarcRecord]:
    """Yield the records of a decompressed stream, skipping blank lines between them."""
    while line := stream.readline(_MAX_HEADER_BYTES):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise CorruptArchiveError(f"Expected a record, found {line[:40]!r}.")
        header, fields = _read_header(stream, line)
        yield WarcRecord(
            header, fields, _read_block(stream, fields.get("content-length", ""))
        )


def normalise_file(source: str, folder: str, level: int) -> dict:
    """Rewrite a gzip archive into ``folder`` with one member per record, and index the members.

    Returns the output file's name, record count and size in bytes, and any corruption error that
    stopped the read.
    """
    file_name = source.rpartition("/")[2]
    report = {"file": file_name, "records": 0, "bytes": 0, "damage": None}
    fs, path = resolve_filesystem(source)
    with (
        fs.open_input_stream(path, None, _BUFFER_BYTES) as compressed,
        _open_atomic_output(f"{folder}/{file_name}{INDEX_SUFFIX}") as index,
        _open_atomic_output(f"{folder}/{file_name}") as archive,
    ):
        try:
            for record in read_records(gzip.GzipFile(fileobj=compressed, mode="rb")):
                member = gzip.compress(
                    record.header + record.block + RECORD_END, level, mtime=0
                )
                archive.write(member)
                index.write(
                    _format_index_line(file_name, report["bytes"], len(member), record)
                )
                report["records"] += 1
                report["bytes"] += len(member)
        except (CorruptArchiveError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            report["damage"] = str(error)
    return report


def resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    """Return the Arrow filesystem and path for a location that Spark has fully qualified."""
    scheme, _, rest = location.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, '/:@')}"
    )


def _read_header(stream: BinaryIO, version_line: bytes) -> tuple[bytes, dict[str, str]]:
    header = bytearray(version_line)
    fields = {}
    name = ""
    while True:
        line = stream.readline(_MAX_HEADER_BYTES - len(header))
        if not line.endswith(b"\n"):
            raise CorruptArchiveError("A header has no end.")
        header += line
        text = line.decode(errors="replace").rstrip("\r\n")
        if not text:
            return bytes(header), fields
        if text[0] in " \t" and name:
            fields[name] += f" {text.strip()}"
        else:
            name, _, value = text.partition(":")
            name = name.lower()
            fields[name] = value.strip()


def _read_block(stream: BinaryIO, content_length: str) -> bytes:
    """Read a content block in chunks, so an incorrect Content-Length cannot over-allocate memory."""
    if not content_length.isdecimal():
        raise CorruptArchiveError("A record does not state its length.")
    chunks, remaining = [], int(content_length)
    while remaining:
        chunks.append(stream.read(min(remaining, _BUFFER_BYTES)))
        if not chunks[-1]:
            raise CorruptArchiveError("A record is cut off.")
        remaining -= len(chunks[-1])
    return b"".join(chunks)


def _format_index_line(
    file_name: str, offset: int, length: int, record: WarcRecord
) -> bytes:
    entry = {
        "file": file_name,
        "offset": offset,
        "length": length,
        "record_type": record.fields.get("warc-type"),
        "record_id": record.fields.get("warc-record-id"),
        "uri": record.fields.get("warc-target-uri"),
    }
    return f"{json.dumps(entry, separators=(',', ':'))}\n".encode()


@contextmanager
def _open_atomic_output(location: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file unique to this attempt, and rename it on success."""
    fs, path = resolve_filesystem(location)
    parent_dir = path.rpartition("/")[0]
    temp_path = f"{parent_dir}/.draft-{uuid.uuid4().hex}"
    fs.create_dir(parent_dir)
    with fs.open_output_stream(temp_path, None, _BUFFER_BYTES) as stream:
        yield stream
    fs.move(temp_path, path)
