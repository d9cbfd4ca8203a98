"""A Spark data source, ``format("warc")``, for reading and writing web archives.

The reader groups small files into partitions and splits large ones. Filters on the record type and the other header
columns are pushed down: the reader parses the header first and skips decoding the block if the record is filtered out.
Files are accessed through PyArrow, so paths may be local or on HDFS, S3 or any other filesystem PyArrow supports.
"""

import io
import operator
import os
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain, groupby
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import datasource as source
from pyspark.sql.functions import array, inline, struct
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from footfall.llm.tasks import ship_library
from footfall.llm.warc_format import (
    Record,
    WarcError,
    encode_record,
    encode_header_block,
    parse_header_block,
    read_records,
)

# Maps string columns to their WARC header fields.
HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
}
_FIELDS = pa.map_(pa.string(), pa.string())
RECORD_SCHEMA = pa.schema(
    {
        **dict.fromkeys(HEADER_COLUMNS, pa.string()),
        "content_length": pa.int64(),
        "headers": _FIELDS,
        "http_status": pa.int32(),
        "http_headers": _FIELDS,
        "payload": pa.binary(),
        "path": pa.string(),
        "offset": pa.int64(),
    }
)

FILE_BYTES = 128 * 1024 * 1024
SPLIT_BYTES = 2 * FILE_BYTES

_BATCH_BYTES = 4 * 1024 * 1024
_ROWS_PER_SLICE = 256
_HEADER_COST_BYTES = 1024
_OPEN_COST_BYTES = 1024 * 1024
_BUFFER_BYTES = 1024 * 1024

_HTTP_HEAD_END = re.compile(rb"\r?\n\r?\n")
_HTTP_STATUS = re.compile(r"HTTP/\S+ +([0-9]{3})\b")

_COMPARISONS: dict[type, Callable] = {
    source.EqualTo: operator.eq,
    source.GreaterThan: operator.gt,
    source.GreaterThanOrEqual: operator.ge,
    source.LessThan: operator.lt,
    source.LessThanOrEqual: operator.le,
    source.In: lambda value, choices: value in choices
    or (None if None in choices else False),
    source.StringStartsWith: str.startswith,
    source.StringEndsWith: str.endswith,
    source.StringContains: operator.contains,
}


def read_warc(
    spark: SparkSession,
    path: str,
    where: Column | str = "true",
    payloads: bool = True,
    skip_damaged: bool = False,
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Read one :data:`RECORD_SCHEMA` row per record from a file, or a directory tree of ``.warc`` and ``.warc.gz`` files.

    ``headers`` holds all fields keyed by lowercase name, and columns for missing fields are null. ``payload`` is the
    raw body of an HTTP message, or the whole block for other records. If ``payloads`` is false, blocks aren't decoded
    and the payload and HTTP columns are null. A directory without archives yields no rows. A corrupt file fails the job
    unless ``skip_damaged`` is set, in which case the records before the corruption are returned.

    Files larger than ``split_bytes`` are split across tasks, unless it is 0 or ``skip_damaged`` is set. If a split
    boundary falls inside a nested archive, the job fails with an explicit error rather than return the inner records.

    Header predicates in ``where`` are pushed down, so this function enables filter pushdown on the session. Later
    filters are not pushed down, because Spark would also apply them to every other use of the same DataFrame.
    """
    _register_data_source(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", True)
    reader = spark.read.format("warc").option(
        "minPartitions", spark.sparkContext.defaultParallelism
    )
    records = reader.options(
        payloads=payloads, skipDamaged=skip_damaged, splitBytes=split_bytes
    ).load(path)
    return records.filter(where).select(inline(array(struct("*"))))


def write_warc(
    records: DataFrame, path: str, compressed: bool = True, file_bytes: int = FILE_BYTES
) -> None:
    """Append WARC files of about ``file_bytes`` each to a directory, writing one record per row.

    :data:`RECORD_SCHEMA` columns are used when present and non-null; other columns are ignored. A record defaults to a
    ``resource`` with a new id and the current time, and is written as an HTTP response if it has an ``http_status``.
    Files are committed only after all tasks succeed, and from only one attempt per task.
    """
    _register_data_source(records.sparkSession)
    projected = records.select(
        *(name for name in records.columns if name in RECORD_SCHEMA.names)
    )
    projected.write.format("warc").options(
        compressed=compressed, fileBytes=file_bytes
    ).mode("append").save(path)


class WarcDataSource(source.DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> StructType:
        return from_arrow_schema(RECORD_SCHEMA)

    def reader(self, schema: StructType) -> "WarcReader":
        return WarcReader(
            self.options["path"],
            columns=schema.names,
            payloads=self._flag("payloads", True),
            skip_damaged=self._flag("skipDamaged", False),
            min_partitions=int(self.options.get("minPartitions", 1)),
            split_bytes=int(self.options.get("splitBytes", SPLIT_BYTES)),
        )

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError("archives are only ever added to")
        file_bytes = int(self.options.get("fileBytes", FILE_BYTES))
        return WarcWriter(
            self.options["path"],
            self._flag("compressed", True),
            file_bytes,
            uuid.uuid4().hex,
        )

    def _flag(self, name: str, default: bool) -> bool:
        return str(self.options.get(name, default)).lower() == "true"


class FileSplit(NamedTuple):
    """A byte range covering part or all of a file."""

    path: str
    start: int
    end: int

    def cost(self) -> int:
        return self.end - self.start + _OPEN_COST_BYTES


@dataclass
class WarcReader(source.DataSourceReader):
    path: str
    columns: list[str]
    payloads: bool = True
    skip_damaged: bool = False
    min_partitions: int = 1
    split_bytes: int = SPLIT_BYTES
    filters: tuple[source.Filter, ...] = ()

    def pushFilters(self, filters: list[source.Filter]) -> Iterable[source.Filter]:
        self.filters = tuple(filter(_is_header_filter, filters))
        return [condition for condition in filters if not _is_header_filter(condition)]

    def partitions(self) -> list[source.InputPartition]:
        """Plan splits from file sizes alone and group small splits into partitions of roughly equal size."""
        splits = [
            split
            for file in _list_archives(self.path)
            for split in self._stretches_of(file)
        ]
        target_bytes = min(
            FILE_BYTES, sum(map(FileSplit.cost, splits)) // self.min_partitions + 1
        )
        groups = _batch_by_size(splits, FileSplit.cost, target_bytes)
        return [source.InputPartition(list(group)) for group in groups] or [
            source.InputPartition([])
        ]

    def read(self, partition: source.InputPartition) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(map(RECORD_SCHEMA.field, self.columns))
        rows = chain.from_iterable(map(self._rows_of, partition.value))
        for batch in _batch_by_size(
            rows,
            lambda row: _HEADER_COST_BYTES + len(row["payload"] or b""),
            _BATCH_BYTES,
        ):
            yield pa.RecordBatch.from_pylist(list(batch), schema)

    def _stretches_of(self, file: fs.FileInfo) -> list[FileSplit]:
        # Don't split with skip_damaged: a split that stops at corrupt data can't validate the start of the next one.
        step = (
            self.split_bytes
            if self.split_bytes > 0 and not self.skip_damaged
            else file.size + 1
        )
        return [
            FileSplit(file.path, start, min(start + step, file.size))
            for start in range(0, file.size, step)
        ]

    def _rows_of(self, split: FileSplit) -> Iterator[dict]:
        path, start, end = split

        def matches_filters(headers: dict[str, str]) -> bool:
            columns = _extract_header_columns(headers)
            return all(
                _evaluate_filter(condition, columns) for condition in self.filters
            )

        with io.BufferedReader(
            _resolve_filesystem(self.path)[0].open_input_file(path), _BUFFER_BYTES
        ) as file:
            try:
                yield from (
                    _record_to_row(record, path)
                    for record in read_records(
                        file, matches_filters, self.payloads, start, end
                    )
                )
            except WarcError as error:
                if not self.skip_damaged:
                    raise WarcError(f"{path}: {error}") from error


@dataclass
class WarcCommitMessage(source.WriterCommitMessage):
    names: list[str]


@dataclass
class WarcWriter(source.DataSourceArrowWriter):
    """Writes to a hidden per-job staging directory. On commit, files reported by tasks move to the output directory."""

    path: str
    compressed: bool
    file_bytes: int
    job: str

    def write(self, batches: Iterator[pa.RecordBatch]) -> WarcCommitMessage:
        filesystem, _, staging_dir = self._folders()
        chunks = (
            batch.slice(i, _ROWS_PER_SLICE)
            for batch in batches
            for i in range(0, len(batch), _ROWS_PER_SLICE)
        )
        rows = chain.from_iterable(chunk.to_pylist() for chunk in chunks)
        message = WarcCommitMessage([])
        for records in _batch_by_size(map(self._encode, rows), len, self.file_bytes):
            message.names.append(f"{uuid.uuid4().hex}.warc{'.gz' * self.compressed}")
            with filesystem.open_output_stream(
                f"{staging_dir}/{message.names[-1]}", None, _BUFFER_BYTES
            ) as file:
                file.writelines(records)
        return message

    def commit(self, messages: list[WarcCommitMessage]) -> None:
        filesystem, output_dir, staging_dir = self._folders()
        for name in chain.from_iterable(message.names for message in messages):
            filesystem.move(f"{staging_dir}/{name}", f"{output_dir}/{name}")
        filesystem.delete_dir(staging_dir)

    def abort(self, messages: list[WarcCommitMessage | None]) -> None:
        filesystem, _, staging_dir = self._folders()
        filesystem.delete_dir(staging_dir)

    def _folders(self) -> tuple[fs.FileSystem, str, str]:
        filesystem, output_dir = _resolve_filesystem(self.path)
        staging_dir = f"{output_dir}/_writing-{self.job}"
        filesystem.create_dir(staging_dir)
        return filesystem, output_dir, staging_dir

    def _encode(self, row: dict) -> bytes:
        block = row.get("payload") or b""
        fields = {name: row.get(column) for column, name in HEADER_COLUMNS.items()}
        fields["WARC-Type"] = fields["WARC-Type"] or "resource"
        fields["WARC-Record-ID"] = fields["WARC-Record-ID"] or f"<{uuid.uuid4().urn}>"
        fields["WARC-Date"] = (
            fields["WARC-Date"] or f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}"
        )
        if row.get("http_status") is not None:
            fields["Content-Type"] = "application/http; msgtype=response"
            block = (
                encode_header_block(
                    f"HTTP/1.1 {row['http_status']} ",
                    dict(row.get("http_headers") or ()),
                )
                + block
            )
        reserved_names = {"content-length", *map(str.lower, fields)}
        extra_fields = {
            name: value
            for name, value in row.get("headers") or ()
            if name.lower() not in reserved_names
        }
        return encode_record(
            fields | extra_fields,
            block,
            compression_level=3 if self.compressed else None,
        )


def _register_data_source(spark: SparkSession) -> None:
    """Register the WARC format. Spark resolves it through the calling thread's active session, which new threads lack."""
    ship_library(spark)
    spark._jvm.SparkSession.setActiveSession(spark._jsparkSession)
    spark.dataSource.register(WarcDataSource)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:") or "://" not in path:
        return fs.LocalFileSystem(), os.path.abspath(re.sub("^file:(//)?", "", path))
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", path))


def _list_archives(path: str) -> list[fs.FileInfo]:
    filesystem, root = _resolve_filesystem(path)
    if (info := filesystem.get_file_info(root)).is_file:
        return [info]
    entries = sorted(
        filesystem.get_file_info(fs.FileSelector(root, recursive=True)),
        key=lambda file: file.path,
    )
    visible_files = (
        file
        for file in entries
        if file.is_file and not re.search("/[._]", file.path[len(root) :])
    )
    return [file for file in visible_files if file.path.endswith((".warc", ".warc.gz"))]


def _batch_by_size(
    items: Iterable, get_size: Callable, limit: int
) -> Iterator[Iterator]:
    """Lazily group items into batches, ending each batch with the item that brings its size to ``limit`` or more."""
    batch_id = batch_size = 0

    def assign_batch(item: object) -> int:
        nonlocal batch_id, batch_size
        if batch_size >= limit:
            batch_id, batch_size = batch_id + 1, 0
        batch_size += get_size(item)
        return batch_id

    return (batch for _, batch in groupby(items, assign_batch))


def _extract_header_columns(headers: dict[str, str]) -> dict:
    string_columns = {
        column: headers.get(name.lower()) for column, name in HEADER_COLUMNS.items()
    }
    return {**string_columns, "content_length": int(headers["content-length"])}


def _record_to_row(record: Record, path: str) -> dict:
    row = _extract_header_columns(record.headers)
    row.update(
        headers=record.headers, payload=record.block, path=path, offset=record.offset
    )
    if record.block and (row["content_type"] or "").lower().startswith(
        "application/http"
    ):
        head, *body = _HTTP_HEAD_END.split(record.block, maxsplit=1)
        first_line, fields = parse_header_block(head)
        status = _HTTP_STATUS.match(first_line)
        row.update(
            http_status=status and int(status[1]),
            http_headers=fields,
            payload=b"".join(body),
        )
    return row


def _is_header_filter(condition: source.Filter) -> bool:
    if isinstance(condition, source.Not):
        return _is_header_filter(condition.child)
    is_supported = type(condition) in (*_COMPARISONS, source.IsNull, source.IsNotNull)
    return is_supported and ".".join(condition.attribute) in (
        *HEADER_COLUMNS,
        "content_length",
    )


def _evaluate_filter(condition: source.Filter, columns: dict) -> bool | None:
    """Evaluate a filter using SQL three-valued logic: a comparison with null returns ``None``."""
    if isinstance(condition, source.Not):
        child_result = _evaluate_filter(condition.child, columns)
        return None if child_result is None else not child_result
    value = columns[condition.attribute[0]]
    if isinstance(condition, source.IsNull | source.IsNotNull):
        return (value is None) == isinstance(condition, source.IsNull)
    return (
        None if value is None else _COMPARISONS[type(condition)](value, condition.value)
    )
