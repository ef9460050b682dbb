"""Extract TSV records from zip archives, the one ingestion step with no built-in Spark operator.

Each task decompresses the zip member as a stream and splits it at record boundaries, in bounded
memory. Field parsing and all further processing are left to Spark.
"""

from __future__ import annotations

import hashlib
import io
import itertools
import lzma
import re
import zipfile
import zlib
from collections.abc import Callable, Generator, Iterator, Sequence
from typing import IO, Any
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs

LANDED = "landed"
UNREADABLE = "unreadable"
NO_TSV = "no_tsv"
UNRECOGNISED = "unrecognised"

Delivery = dict[str, Any]
Columns = dict[str, Sequence[Any]]

# Target size of each read and each batch passed to Spark. Many small archives share one batch.
READ_CHARACTERS = 1 << 22
_ROW_OVERHEAD = 256
# Before buffering a record beyond this length, scan the whole member for an unclosed quote.
LONG_RECORD = 1 << 24

# Regex for one field, valid in both Python and Java. Only a leading quote starts a quoted section.
QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
FIELD = rf'(?:"{QUOTED_TEXT}"|(?!"))[^\t\n]*+'

_BLANK_LINES = r"(?:\r?\n)*+"
_HEADER = re.compile(rf"{_BLANK_LINES}({FIELD}(?:\t{FIELD})*+)\n")
_WHOLE_FIELDS = re.compile(rf"(?:{FIELD}[\t\n])*+")
_OPEN_QUOTE = re.compile(rf'"{QUOTED_TEXT}("?)')

# Exceptions the standard library raises for a corrupt, encrypted or undecodable member.
_DAMAGE = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

# Columns that uniquely identify a delivery.
KEY = ("archive_id", "feed", "file_name")

# Each row is either a data record or the status row that follows an archive's records. Both carry
# ``layout``, a hash of the header, so records do not need to be joined to their archive.
ROWS = pa.schema(
    {
        "archive_id": pa.int64(),
        "feed": pa.string(),
        "file_name": pa.string(),
        "layout": pa.int64(),
        "width": pa.int32(),
        "line_no": pa.int64(),
        "record_no": pa.int64(),
        "line": pa.string(),
        "delivered_at": pa.timestamp("us", "UTC"),
        "status": pa.string(),
        "reason": pa.string(),
        "member": pa.string(),
        "header": pa.string(),
    }
)


class StorageError(Exception):
    """A file system failure. The task should be retried instead of quarantining the archive."""


def locate(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a path or URI to an Arrow file system and the path within it."""
    uri = re.sub("^/", "file:/", re.sub("^s3[an]:", "s3:", path))
    return fs.FileSystem.from_uri(quote(uri, safe="/:@"))


def unpack(deliveries: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Extract deliveries, each with a ``content`` or a ``path``, into batches of :data:`ROWS`."""
    chunks, buffered_chars = [], 0
    for batch in deliveries:
        for delivery in batch.to_pylist():
            for columns in _extract_delivery(delivery):
                chunks.append((delivery, columns))
                buffered_chars += _ROW_OVERHEAD + sum(map(len, columns.get("line", ())))
                if buffered_chars >= READ_CHARACTERS:
                    yield _to_record_batch(chunks)
                    chunks, buffered_chars = [], 0
    if chunks:
        yield _to_record_batch(chunks)


def _extract_delivery(delivery: Delivery) -> Iterator[Columns]:
    if delivery["feed"] is None:
        result = {
            "status": UNRECOGNISED,
            "reason": "the name is not [<number>-]<feed>.tsv.zip",
        }
    else:
        with _open_delivery(delivery) as file:
            try:
                result = yield from _extract_archive(zipfile.ZipFile(file))
            except _DAMAGE as error:
                result = {"status": UNREADABLE, "reason": str(error) or "cut off"}
    result["delivered_at"] = delivery["delivered_at"]
    yield {name: [value] for name, value in result.items()}


def _open_delivery(delivery: Delivery) -> IO[bytes]:
    if "content" in delivery:
        return io.BytesIO(delivery["content"] or b"")
    filesystem, path = locate(delivery["path"])
    return _StorageFileReader(filesystem.open_input_file(path))


class _StorageFileReader(io.IOBase):
    """Raises read failures as :class:`StorageError` to distinguish them from archive corruption."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        self.seekable = file.seekable
        self.tell = file.tell

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        # Like ``BytesIO``, clamp end-relative seeks to the start of the file.
        from_end = whence == io.SEEK_END
        return self._file.seek(
            max(offset, -self._file.size()) if from_end else offset, whence
        )

    def read(self, size: int = -1) -> bytes:
        try:
            return self._file.read(None if size < 0 else size)
        except OSError as error:
            raise StorageError(str(error)) from error

    def close(self) -> None:
        self._file.close()


def _extract_archive(
    archive: zipfile.ZipFile,
) -> Generator[Columns, None, dict[str, Any]]:
    """Yield the numbered records of the first TSV member and return the archive's status row."""
    members = (
        entry for entry in archive.infolist() if entry.filename.lower().endswith(".tsv")
    )
    member = next(members, None)
    if member is None:
        return {"status": NO_TSV, "reason": "no member name ends in .tsv"}

    def open_text() -> IO[str]:
        return io.TextIOWrapper(archive.open(member), encoding="utf-8-sig", newline="")

    line_offset, record_numbers = 0, itertools.count()
    splitter = _RecordSplitter(open_text)
    for lines, extra_fields in splitter:
        yield {
            "layout": [splitter.layout] * len(lines),
            "width": [splitter.width] * len(lines),
            "line": lines,
            "line_no": range(line_offset, line_offset + len(lines)),
            "record_no": [
                None if extra else next(record_numbers) for extra in extra_fields
            ],
        }
        line_offset += len(lines)
    return {
        "status": LANDED,
        "member": member.filename,
        "header": splitter.header,
        "layout": splitter.layout,
    }


class _RecordSplitter:
    """Yields chunks of complete records, along with each one's fields beyond the header width."""

    def __init__(self, open_text: Callable[[], IO[str]]) -> None:
        self.header: str | None = None
        self.layout: int | None = None
        self.width = 0
        self._open_text = open_text

    def __iter__(self) -> Iterator[tuple[Sequence[str], Sequence[str]]]:
        buffer = ""
        record_pattern = None
        at_eof = False
        quotes_balanced = False
        with self._open_text() as stream:
            while not at_eof:
                chunk = stream.read(max(READ_CHARACTERS, len(buffer)))
                at_eof = not chunk
                buffer += chunk or "\r\n"
                if record_pattern is None and (match := _HEADER.match(buffer)):
                    record_pattern, buffer = (
                        self._take_header(match[1]),
                        buffer[match.end() :],
                    )
                if record_pattern and buffer:
                    matches = record_pattern.findall(buffer)
                    buffer = matches.pop()[2] if matches[-1][2] else ""
                    if matches:
                        lines, extra_fields, _ = zip(*matches, strict=True)
                        yield lines, extra_fields
                if len(buffer) > LONG_RECORD and not quotes_balanced:
                    if not (quotes_balanced := self._all_quotes_close()):
                        raise ValueError("unclosed quote")
        if buffer.strip("\r\n"):
            raise ValueError("unclosed quote")

    def _take_header(self, header: str) -> re.Pattern[str]:
        self.header, self.width = header, len(re.findall(rf"{FIELD}\t", f"{header}\t"))
        self.layout = int.from_bytes(
            hashlib.sha256(header.encode()).digest()[:8], signed=True
        )
        return _compile_record_pattern(self.width)

    def _all_quotes_close(self) -> bool:
        """Return whether every quoted field is closed, keeping only quote state between chunks."""
        quote_state = ""
        with self._open_text() as stream:
            while chunk := stream.read(READ_CHARACTERS):
                chunk = quote_state + chunk
                partial_field = chunk[_WHOLE_FIELDS.match(chunk).end() :]
                quote_match = _OPEN_QUOTE.fullmatch(partial_field)
                quote_state = (
                    f'"{quote_match[1]}' if quote_match else "x" * bool(partial_field)
                )
        return quote_state != '"'


def _compile_record_pattern(width: int) -> re.Pattern[str]:
    """Compile a regex capturing a record and its fields beyond ``width``, or a partial record."""
    record_regex = rf"{FIELD}(?:\t{FIELD}){{0,{width - 1}}}+((?:\t{FIELD})*+)"
    return re.compile(rf"{_BLANK_LINES}({record_regex})\n|(.+)", re.DOTALL)


def _to_record_batch(chunks: list[tuple[Delivery, Columns]]) -> pa.RecordBatch:
    merged = {name: [] for name in ROWS.names}
    for delivery, columns in chunks:
        num_rows = len(next(iter(columns.values())))
        key = {name: delivery[name] for name in KEY}
        for name, values in merged.items():
            values.extend(columns.get(name) or [key.get(name)] * num_rows)
    return pa.RecordBatch.from_pydict(merged, ROWS)
