"""Read and write WARC (ISO 28500) records, either uncompressed or gzip-compressed per record."""

import re
import struct
import zlib
from collections.abc import Callable, Iterator, Mapping
from contextlib import suppress
from itertools import islice
from typing import BinaryIO, NamedTuple

_LINE_END = b"\r\n"
_BLANK_LINE = _LINE_END * 2
_MAX_HEADER_BYTES = 2**24
_CHUNK_BYTES = 2**16
_HEADER_GUESS_BYTES = 1024

# Number of records to parse from a candidate offset before accepting it as a record boundary.
_PROBE_RECORDS = 4

# Gzip header with the standard's optional "sl" field, which stores the member's compressed and uncompressed sizes.
_GZIP_MAGIC = b"\x1f\x8b"
_SKIP_HEADER = struct.Struct("<4s6x6sII")
_SKIP_HEADER_MARKS = _GZIP_MAGIC + b"\x08\x04", b"\x0c\x00sl\x08\x00"
_GZIP_TRAILER = struct.Struct("<II")


class WarcError(ValueError):
    """Raised when a file is corrupt or not in WARC format."""


class Record(NamedTuple):
    offset: int
    headers: dict[str, str]
    block: bytes | None


def encode_header_block(start_line: str, fields: Mapping[str, object]) -> bytes:
    """Encode a start line, ``name: value`` fields and a closing blank line, omitting nulls and escaping line breaks."""
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return (
        _LINE_END.join(
            line.replace("\r", "%0D").replace("\n", "%0A").encode() for line in lines
        )
        + _BLANK_LINE
    )


def parse_header_block(block: bytes) -> tuple[str, dict[str, str]]:
    """Return the start line and the fields keyed by lowercase name. Folded and repeated fields are joined."""
    start_line, *lines = (
        block.decode(errors="replace").replace("\r\n", "\n").split("\n")
    )
    fields, name = {}, None
    for line in lines:
        if line[:1] in (" ", "\t") and name:
            fields[name] += " " + line.strip(" \t")
        elif ":" in line:
            name, _, value = line.partition(":")
            name = name.strip().lower()
            value = value.strip(" \t")
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return start_line, fields


def encode_record(
    fields: Mapping[str, object], block: bytes, compression_level: int | None
) -> bytes:
    record = (
        encode_header_block("WARC/1.1", {**fields, "Content-Length": len(block)})
        + block
        + _BLANK_LINE
    )
    if compression_level is None:
        return record
    compressed = zlib.compress(record, compression_level, -zlib.MAX_WBITS)
    size = len(record)
    header = _SKIP_HEADER.pack(
        *_SKIP_HEADER_MARKS,
        _SKIP_HEADER.size + len(compressed) + _GZIP_TRAILER.size,
        size,
    )
    return header + compressed + _GZIP_TRAILER.pack(zlib.crc32(record), size)


def read_records(
    file: BinaryIO,
    predicate: Callable[[dict[str, str]], bool],
    with_blocks: bool,
    start: int = 0,
    end: int | None = None,
) -> Iterator[Record]:
    """Yield records whose headers match ``predicate`` from a seekable file or its byte range ``start`` to ``end``.

    Unneeded blocks are skipped by seeking. They are only decompressed if their gzip member doesn't store its length.

    WARC has no sync markers, so both ends of a split advance to the next offset that parses as a record. Reading must
    then stop exactly at the split's end, which validates the start of the next split. As a result, either the splits
    of a file yield each record exactly once, or one fails because a boundary falls inside a nested WARC payload.
    """
    reader_cls = _GzipMemberReader if file.read(2) == _GZIP_MAGIC else _Plain
    size = file.seek(0, 2)
    end = size if end is None else min(end, size)
    offset = _find_record(file, reader_cls, start, end) if start else 0
    if offset < end:
        yield from _records(
            file,
            reader_cls,
            offset,
            _find_record(file, reader_cls, end, size),
            predicate,
            with_blocks,
        )


def _find_record(
    file: BinaryIO, reader_cls: type["_Plain"], start: int, end: int
) -> int:
    """Return the first offset from ``start`` at which records parse, or ``end`` if there is none before it."""
    size = file.seek(0, 2)
    for chunk_start in range(start, end, _CHUNK_BYTES):
        file.seek(chunk_start)
        chunk = file.read(
            min(_CHUNK_BYTES, end - chunk_start) + len(reader_cls.OPENING) - 1
        )
        for offset in (
            chunk_start + match.start()
            for match in re.finditer(re.escape(reader_cls.OPENING), chunk)
        ):
            file.seek(max(offset - len(reader_cls.BEFORE), 0))
            if file.read(len(reader_cls.BEFORE)) != reader_cls.BEFORE:
                continue
            with suppress(WarcError):
                records = list(
                    islice(
                        _records(file, reader_cls, offset, size, lambda _: True, False),
                        _PROBE_RECORDS,
                    )
                )
                if records and records[0].offset == offset:
                    return offset
    return end


def _records(
    file: BinaryIO,
    reader_cls: type["_Plain"],
    start: int,
    end: int,
    predicate: Callable,
    with_blocks: bool,
) -> Iterator[Record]:
    reader = reader_cls(file)
    file.seek(start)
    while True:
        offset, header_block = reader.next_header()
        if offset == end:
            return
        if offset > end:
            raise WarcError(
                f"a payload holds another archive at byte {end}, so this file must be read unsplit"
            )
        version, headers = parse_header_block(header_block)
        length = headers.get("content-length", "")
        if not (version.startswith("WARC/") and length.isdecimal()):
            raise WarcError(f"no record starts at byte {offset}")
        is_match = predicate(headers)
        block = (
            reader.take(int(length))
            if is_match and with_blocks
            else reader.skip(int(length))
        )
        if is_match:
            yield Record(offset, headers, block)


class _Plain:
    """Reader for uncompressed archives that buffers only enough bytes to parse a header."""

    BEFORE, OPENING = _BLANK_LINE, b"WARC/"

    def __init__(self, file: BinaryIO):
        self._file = file
        self._size = file.seek(0, 2)
        self._ahead = b""

    def next_header(self) -> tuple[int, bytes]:
        """Return the next record's offset and header. The header is empty at end of file."""
        while not (stripped := self._ahead.lstrip(_LINE_END)):
            self._ahead = self._fetch(_HEADER_GUESS_BYTES)
            if not self._ahead:
                return self._size, b""
        self._ahead = stripped
        offset = self._offset()
        while (header_end := self._ahead.find(_BLANK_LINE)) < 0:
            if len(self._ahead) > _MAX_HEADER_BYTES:
                raise WarcError(f"the header at byte {offset} doesn't end")
            self._ahead += self._fetch_some(len(self._ahead))
        return offset, self.take(header_end + len(_BLANK_LINE))

    def take(self, num_bytes: int) -> bytes:
        return b"".join(self._chunks(num_bytes))

    def skip(self, num_bytes: int) -> None:
        if num_bytes <= len(self._ahead):
            self._ahead = self._ahead[num_bytes:]
        else:
            self._jump(self._offset() + num_bytes)

    def _chunks(self, num_bytes: int) -> Iterator[bytes]:
        while num_bytes:
            self._ahead = self._ahead or self._fetch_some(min(num_bytes, _CHUNK_BYTES))
            chunk, self._ahead = self._ahead[:num_bytes], self._ahead[num_bytes:]
            num_bytes -= len(chunk)
            yield chunk

    def _fetch_some(self, max_bytes: int) -> bytes:
        if not (data := self._fetch(max_bytes)):
            raise WarcError("the last record is cut off")
        return data

    def _jump(self, position: int) -> None:
        if position > self._size:
            raise WarcError("the last record is cut off")
        self._file.seek(position)
        self._ahead = b""

    def _fetch(self, max_bytes: int) -> bytes:
        return self._file.read(max_bytes)

    def _offset(self) -> int:
        return self._file.tell() - len(self._ahead)


class _GzipMemberReader(_Plain):
    """Reader for concatenated gzip members. A record's offset is the offset of its member."""

    BEFORE, OPENING = b"", _GZIP_MAGIC + b"\x08"

    def __init__(self, file: BinaryIO):
        super().__init__(file)
        self._inflater = None
        self._start = self._packed_size = self._left = 0

    def skip(self, num_bytes: int) -> None:
        if (
            self._inflater
            and self._packed_size
            and len(self._ahead) + self._left == num_bytes + len(_BLANK_LINE)
        ):
            self._inflater = None
            self._jump(self._start + self._packed_size)
        else:
            for _ in self._chunks(num_bytes):
                pass

    def _fetch(self, max_bytes: int) -> bytes:
        while self._inflater or self._open_member():
            compressed = self._inflater.unconsumed_tail or self._file.read(
                max(max_bytes, _HEADER_GUESS_BYTES)
            )
            try:
                data = self._inflater.decompress(compressed, max_bytes)
            except zlib.error as error:
                raise WarcError(
                    f"the member at byte {self._start} is damaged"
                ) from error
            if self._inflater.eof:
                self._file.seek(-len(self._inflater.unused_data), 1)
                self._inflater = None
            elif not compressed and not data:
                raise WarcError("the last record is cut off")
            if data:
                self._left -= len(data)
                return data
        return b""

    def _open_member(self) -> bool:
        self._start = self._file.tell()
        if self._start == self._size:
            return False
        header = self._file.read(_SKIP_HEADER.size).ljust(_SKIP_HEADER.size)
        *markers, compressed_size, self._left = _SKIP_HEADER.unpack(header)
        self._packed_size = (
            compressed_size if tuple(markers) == _SKIP_HEADER_MARKS else 0
        )
        self._file.seek(self._start)
        self._inflater = zlib.decompressobj(16 + zlib.MAX_WBITS)
        return True

    def _offset(self) -> int:
        return self._start
