"""The ``warc`` data source: reads and writes web archives as DataFrames, with predicate pushdown on headers.

Each row is one WARC record. Besides the columns in ``COLUMN_TYPES``, a schema may include any header in
snake case, such as ``warc_ip_address``. Record blocks are read only if it includes ``http_head`` or ``payload``.
Files are opened through PyArrow, so they may be on any file system that it supports and executors can access.
"""

from __future__ import annotations

import io
import operator
import os
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack, suppress
from dataclasses import dataclass
from urllib.parse import urlparse

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, datasource
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhound.llm.documents import Batches, iter_rows
from tallyhound.llm.warc_format import BLANK_LINE, encode_record, read_records
from tallyhound.storage import qualified_uri
from tallyhound.tables import require_columns, to_ddl_schema

# Maps column names to the standard WARC headers.
COLUMN_TO_HEADER = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "profile": "WARC-Profile",
    "content_type": "Content-Type",
}
COLUMN_TYPES = {
    **dict.fromkeys(COLUMN_TO_HEADER, "string"),
    "content_length": "bigint",
    "headers": "map<string, string>",
    "file": "string",
    "http_head": "string",
    "payload": "binary",
}
_SCHEMA = to_ddl_schema(COLUMN_TYPES)
_BLOCK_COLUMNS = ("http_head", "payload")
_HEADER_COLUMNS = tuple(name for name in COLUMN_TYPES if name not in _BLOCK_COLUMNS)
_COMPARISONS = {
    datasource.EqualTo: operator.eq,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.In: lambda value, choices: value in choices
    or (None if None in choices else False),
    datasource.StringStartsWith: str.startswith,
    datasource.StringEndsWith: str.endswith,
    datasource.StringContains: operator.contains,
}
_TARGET_FILE_BYTES = 128 << 20
_BATCH_ROWS = 2048
_BATCH_BYTES = 8 << 20


def read_warc(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = _HEADER_COLUMNS,
    partition_bytes: int = _TARGET_FILE_BYTES,
    *,
    where: Column | str = "true",
) -> DataFrame:
    """Read the given columns from a WARC file or directory tree. A directory without archives yields no rows.

    Files are never split, and are packed into partitions of up to ``partition_bytes``. Missing headers are null.
    Record blocks are decoded only if ``columns`` includes ``payload`` or ``http_head``, which the default omits.

    ``where`` is a predicate on the selected columns. Its conditions on headers and file names are pushed down, so
    non-matching records are skipped without decoding. Filters on the returned DataFrame are evaluated by Spark.
    """
    _register_data_source(spark)
    reader = spark.read.format("warc").schema(
        to_ddl_schema({name: COLUMN_TYPES.get(name, "string") for name in columns})
    )
    options = {
        "partitionBytes": partition_bytes,
        "minPartitions": spark.sparkContext.defaultParallelism,
    }
    records = reader.options(**options).load(qualified_uri(spark, path)).where(where)
    # A non-deterministic filter blocks further pushdown, so all scans of this source push the same filters.
    return records.where("spark_partition_id() >= 0")


def write_warc(
    records: DataFrame,
    path: str,
    *,
    compress: bool = True,
    file_bytes: int = _TARGET_FILE_BYTES,
) -> None:
    """Append the records to a directory as new files of about ``file_bytes``, preserving existing files.

    Null or missing header columns are omitted, and a null payload is written as empty. Other columns are ignored,
    except for a ``headers`` map of extra headers. Files become visible only after every task has succeeded.
    """
    require_columns(records, ["record_type", "record_id", "date"], "the WARC records")
    _register_data_source(records.sparkSession)
    columns = [
        name
        for name in records.columns
        if name in (*COLUMN_TO_HEADER, "headers", *_BLOCK_COLUMNS)
    ]
    writer = (
        records.select(*columns)
        .write.format("warc")
        .options(compress=compress, fileBytes=file_bytes)
    )
    writer.save(qualified_uri(records.sparkSession, path), mode="append")


def _register_data_source(spark: SparkSession) -> None:
    if spark.conf.get("spark.tallyhound.warc.registered", None) is None:
        spark.dataSource.register(WarcDataSource)
        spark.conf.set("spark.tallyhound.warc.registered", "true")
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    return (
        fs.FileSystem.from_uri(path)
        if urlparse(path).scheme
        else (fs.LocalFileSystem(), os.path.abspath(path))
    )


class WarcDataSource(datasource.DataSource):
    """Read options are ``partitionBytes`` and ``minPartitions``; write options are ``compress`` and ``fileBytes``.

    Spark 4.1 reuses one reader per ``load``, so the most recently pushed filters apply to all of its scans.
    Call ``load`` once per set of filters, or use ``read_warc``, whose result is safe to reuse.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return _SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        sizes = int(self.options.get("partitionBytes", _TARGET_FILE_BYTES)), int(
            self.options.get("minPartitions", 1)
        )
        return WarcReader(self.options["path"], schema, *sizes)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError(
                "archives are never overwritten; append, or write to a new folder"
            )
        compress = self.options.get("compress", "true").lower() == "true"
        return WarcWriter(
            self.options["path"],
            compress,
            int(self.options.get("fileBytes", _TARGET_FILE_BYTES)),
        )


class WarcReader(datasource.DataSourceReader):
    """Plans partitions of whole files and decodes only the records that match the pushed filters."""

    def __init__(
        self, path: str, schema: StructType, partition_bytes: int, min_partitions: int
    ) -> None:
        self.path, self.schema = path, schema
        self.partition_bytes = partition_bytes
        self.min_partitions = min_partitions
        self.filters: list[datasource.Filter] = []

    def pushFilters(
        self, filters: list[datasource.Filter]
    ) -> Iterable[datasource.Filter]:
        """Push down filters on individual headers and the file name, and return the rest for Spark to evaluate."""
        self.filters = [
            f
            for f in filters
            if _get_filter_column(f) not in (None, "headers", *_BLOCK_COLUMNS)
        ]
        return [f for f in filters if f not in self.filters]

    def partitions(self) -> list[datasource.InputPartition]:
        """Pack files into partitions, largest first, skipping hidden files and those pruned by a filter."""
        filesystem, root = _resolve_filesystem(self.path)
        files = [filesystem.get_file_info(root)]
        if not files[0].is_file:
            entries = filesystem.get_file_info(fs.FileSelector(root, recursive=True))
            files = [
                info
                for info in entries
                if info.is_file and not _is_hidden(info.path[len(root) :])
            ]
        file_filters = [f for f in self.filters if _get_filter_column(f) == "file"]
        files = [
            info
            for info in files
            if all(_evaluate_filter(f, info.path) for f in file_filters)
        ]
        target_bytes = min(
            self.partition_bytes, sum(info.size for info in files) / self.min_partitions
        )
        file_groups, group_bytes = [[]], 0
        for info in sorted(files, key=lambda info: (-info.size, info.path)):
            if file_groups[-1] and group_bytes + info.size > target_bytes:
                file_groups.append([])
                group_bytes = 0
            file_groups[-1].append(info.path)
            group_bytes += info.size
        return [datasource.InputPartition(paths) for paths in file_groups]

    def read(self, partition: datasource.InputPartition) -> Batches:
        """Yield the partition's records as Arrow batches of bounded size."""
        schema = to_arrow_schema(self.schema)
        rows, batch_bytes = [], 0
        for path in partition.value:
            for row, block_bytes in self._rows(path):
                rows.append(row)
                batch_bytes += block_bytes
                if len(rows) == _BATCH_ROWS or batch_bytes >= _BATCH_BYTES:
                    yield pa.record_batch(list(zip(*rows)), schema=schema)
                    rows, batch_bytes = [], 0
        if rows:
            yield pa.record_batch(list(zip(*rows)), schema=schema)

    def _rows(self, path: str) -> Iterator[tuple[list, int]]:
        columns = self.schema.names
        getters = {name: _make_column_getter(name, path) for name in columns}
        filter_getters = [
            (f, _make_column_getter(_get_filter_column(f), path)) for f in self.filters
        ]
        read_blocks = any(name in _BLOCK_COLUMNS for name in columns)

        def matches_filters(headers: dict[str, str]) -> bool:
            return all(
                _evaluate_filter(f, get_value(headers))
                for f, get_value in filter_getters
            )

        with _resolve_filesystem(self.path)[0].open_input_file(path) as file:
            buffered = io.BufferedReader(file, 1 << 18)
            try:
                for headers, block in read_records(
                    buffered, file.size(), matches_filters, read_blocks
                ):
                    parts = _split_block(headers, block) if read_blocks else {}
                    row = [
                        parts[name] if name in parts else getters[name](headers)
                        for name in columns
                    ]
                    yield row, len(block or b"")
            except ValueError as error:
                raise ValueError(f"{path} is not a whole WARC file: {error}") from error


def _is_hidden(relative_path: str) -> bool:
    return any(part.startswith(("_", ".")) for part in relative_path.split("/"))


def _make_column_getter(column: str, path: str) -> Callable[[dict[str, str]], object]:
    """Return a function that extracts a column's value from a record's headers."""
    header = COLUMN_TO_HEADER.get(column, column.replace("_", "-")).lower()
    special_getters = {
        "file": lambda headers: path,
        "headers": lambda headers: list(headers.items()),
        "content_length": lambda headers: int(headers[header]),
    }
    return special_getters.get(column, lambda headers: headers.get(header))


def _split_block(headers: dict[str, str], block: bytes) -> dict[str, object]:
    """Split an HTTP message into its head and raw body. A non-HTTP block is returned whole as the payload."""
    if not headers.get("content-type", "").lower().startswith("application/http"):
        return {"http_head": None, "payload": block}
    head, _, payload = block.partition(BLANK_LINE)
    return {"http_head": head.decode("latin-1"), "payload": payload}


def _get_filter_column(predicate: datasource.Filter) -> str | None:
    """Return the top-level column a filter references, or None if ``_evaluate_filter`` does not support the filter."""
    if isinstance(predicate, datasource.Not):
        return _get_filter_column(predicate.child)
    is_supported = type(predicate) in (
        *_COMPARISONS,
        datasource.IsNull,
        datasource.IsNotNull,
        datasource.EqualNullSafe,
    )
    return (
        predicate.attribute[0]
        if is_supported and len(predicate.attribute) == 1
        else None
    )


def _evaluate_filter(predicate: datasource.Filter, value: object) -> bool | None:
    """Evaluate a filter on a value using SQL three-valued logic, where None means unknown."""
    if isinstance(predicate, datasource.Not):
        result = _evaluate_filter(predicate.child, value)
        return None if result is None else not result
    if type(predicate) in _COMPARISONS:
        return (
            None
            if value is None or predicate.value is None
            else _COMPARISONS[type(predicate)](value, predicate.value)
        )
    if isinstance(predicate, datasource.EqualNullSafe):
        return value == predicate.value
    return (value is None) == isinstance(predicate, datasource.IsNull)


@dataclass
class _WarcCommitMessage(datasource.WriterCommitMessage):
    names: list[str]


@dataclass
class WarcWriter(datasource.DataSourceArrowWriter):
    """Writes separate hidden staging files per task attempt, and publishes those of successful attempts on commit."""

    path: str
    compress: bool
    file_bytes: int

    def write(self, iterator: Batches) -> _WarcCommitMessage:
        filesystem, root = _resolve_filesystem(self.path)
        names, remaining_bytes = [], 0
        with ExitStack() as stack:
            for batch in iterator:
                columns = batch.schema.names
                for row in iter_rows([batch]):
                    if remaining_bytes <= 0:
                        stack.close()
                        filesystem.create_dir(root)
                        names.append(
                            f"part-{uuid.uuid4().hex}.warc{'.gz' if self.compress else ''}"
                        )
                        stream = filesystem.open_output_stream(
                            f"{root}/_{names[-1]}",
                            compression=None,
                            buffer_size=1 << 20,
                        )
                        output, remaining_bytes = (
                            stack.enter_context(stream),
                            self.file_bytes,
                        )
                    remaining_bytes -= output.write(
                        self._encode(dict(zip(columns, row)))
                    )
        return _WarcCommitMessage(names)

    def _encode(self, row: dict) -> bytes:
        headers = {
            header: row[column]
            for column, header in COLUMN_TO_HEADER.items()
            if row.get(column) is not None
        }
        if row.get("headers"):
            reserved_headers = {"content-length", *map(str.lower, headers)}
            extra_headers = [
                (name, value) for name, value in row["headers"] if value is not None
            ]
            headers |= {
                name: value
                for name, value in extra_headers
                if name.lower() not in reserved_headers
            }
        block = row.get("payload") or b""
        if row.get("http_head") is not None:
            block = (
                row["http_head"].encode("latin-1", errors="replace")
                + BLANK_LINE
                + block
            )
        return encode_record(headers, block, self.compress)

    def commit(self, messages: list[_WarcCommitMessage | None]) -> None:
        filesystem, root = _resolve_filesystem(self.path)
        filesystem.create_dir(root)
        for message in filter(None, messages):
            for name in message.names:
                filesystem.move(f"{root}/_{name}", f"{root}/{name}")

    def abort(self, messages: list[_WarcCommitMessage | None]) -> None:
        filesystem, root = _resolve_filesystem(self.path)
        for message in filter(None, messages):
            for name in message.names:
                with suppress(FileNotFoundError):
                    filesystem.delete_file(f"{root}/_{name}")
