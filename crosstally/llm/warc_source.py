"""The ``warc`` data source, which reads and writes directories of web archives.

``http_header`` (string) and ``payload`` (binary) are the two parts of a record's block. Every other
column (string or bigint) maps to a header field, e.g. ``warc_type`` to ``WARC-Type``.
Paths can be local or any URI supported by ``pyarrow.fs``.

Prefer ``read_warc`` to ``spark.read.format("warc")``. Spark 4.1 caches the filters last pushed down
to a Python source on the loaded DataFrame, and also applies them to other queries that reuse it.
"""

import io
import operator
import os
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, datasource
from pyspark.sql.functions import struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StructType

from crosstally.functions.columns import evaluate_once
from crosstally.llm.warc_records import Fields, encode_record, scan_records, split_block

RECORD_SCHEMA = (
    "warc_type string, warc_record_id string, warc_date string, warc_target_uri string, "
    "warc_payload_digest string, warc_refers_to string, content_type string, "
    "content_length bigint, http_header string, payload binary"
)

_BLOCK_COLUMNS = ("http_header", "payload")
_FILE_BYTES = 128 * 2**20
_BATCH_BYTES = 8 * 2**20
_BATCH_ROWS = 4096

# Maps each supported pushdown filter to the predicate applied to a non-null header value.
_FILTER_OPERATORS = {
    datasource.EqualTo: operator.eq,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.In: lambda value, options: value in options,
    datasource.IsNotNull: lambda value, _: True,
    datasource.StringStartsWith: str.startswith,
    datasource.StringEndsWith: str.endswith,
    datasource.StringContains: operator.contains,
}


def register(spark: SparkSession) -> None:
    """Register the data source with the session and enable filter pushdown for Python sources."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    # Spark resolves the format through the thread's active session, which is unset in a new thread.
    spark._jsparkSession.setActiveSession(spark._jsparkSession)
    spark.dataSource.register(WarcSource)


def read_warc(
    spark: SparkSession,
    path: str,
    schema: str = RECORD_SCHEMA,
    where: Column | str = "true",
    partition_bytes: int = _FILE_BYTES,
) -> DataFrame:
    """Read the records matching ``where`` from a WARC file or a directory of WARC files.

    Predicates on header columns are pushed down and applied before blocks are decoded. No blocks
    are decoded if ``schema`` has no block column. Missing fields and non-numeric values in bigint
    columns are null. An empty directory yields no rows; a corrupt file raises an error naming it.
    """
    register(spark)
    parallelism = spark.sparkContext.defaultParallelism
    reader = spark.read.options(
        partition_bytes=partition_bytes, min_partitions=parallelism
    )
    records = reader.load(path, "warc", schema).filter(where)
    # The generator blocks pushdown of downstream filters, so the result is safe to reuse.
    return records.select(evaluate_once(struct("*")).alias("record")).select("record.*")


def write_warc(records: DataFrame, path: str, file_bytes: int = _FILE_BYTES) -> None:
    """Append gzipped WARC files to a directory. They become visible once all tasks succeed."""
    register(records.sparkSession)
    records.write.save(path, "warc", "append", file_bytes=file_bytes)


class WarcSource(datasource.DataSource):
    """WARC source with options ``path``, ``partition_bytes``, ``min_partitions``, ``file_bytes``."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return RECORD_SCHEMA

    def reader(self, schema: StructType) -> "WarcReader":
        return WarcReader(
            self.options["path"],
            schema,
            int(self.options.get("partition_bytes", _FILE_BYTES)),
            int(self.options.get("min_partitions", 1)),
        )

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError(
                "archives are only ever added to; write with mode 'append'"
            )
        return WarcWriter(
            self.options["path"], int(self.options.get("file_bytes", _FILE_BYTES))
        )


@dataclass
class WarcReader(datasource.DataSourceReader):
    """Bin-packs files into partitions and applies pushed-down filters to record headers."""

    path: str
    schema: StructType
    partition_bytes: int
    min_partitions: int
    filters: tuple[datasource.Filter, ...] = ()

    def pushFilters(self, filters: list[datasource.Filter]) -> list[datasource.Filter]:
        self.filters = tuple(filter(_is_header_filter, filters))
        return [condition for condition in filters if not _is_header_filter(condition)]

    def partitions(self) -> list[datasource.InputPartition]:
        archives = _list_archives(self.path)
        max_bytes = min(
            self.partition_bytes,
            sum(file.size for file in archives) / self.min_partitions,
        )
        groups, group_bytes = [[]], 0
        for file in sorted(archives, key=lambda file: (-file.size, file.path)):
            if groups[-1] and group_bytes + file.size > max_bytes:
                groups.append([])
                group_bytes = 0
            groups[-1].append(file.path)
            group_bytes += file.size
        return [datasource.InputPartition(paths) for paths in groups]

    def read(self, partition: datasource.InputPartition) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(self.schema)
        rows = []
        batch_bytes = 0
        for fields, block in chain.from_iterable(map(self._scan, partition.value)):
            row = {name: self._value(fields, name) for name in schema.names}
            rows.append(row | dict(zip(_BLOCK_COLUMNS, split_block(fields, block))))
            batch_bytes += len(block)
            if batch_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def _scan(self, path: str) -> Iterator[tuple[Fields, bytes]]:
        file_system, _ = _resolve_path(self.path)
        read_blocks = any(name in _BLOCK_COLUMNS for name in self.schema.names)
        with io.BufferedReader(file_system.open_input_file(path), _BATCH_BYTES) as file:
            try:
                yield from scan_records(file, self._passes, read_blocks)
            except (ValueError, EOFError, zlib.error) as error:
                raise ValueError(f"{path} is damaged: {error}") from error

    def _passes(self, fields: Fields) -> bool:
        for condition in self.filters:
            is_negated = isinstance(condition, datasource.Not)
            base_filter = condition.child if is_negated else condition
            value = self._value(fields, base_filter.attribute[0])
            operand = getattr(base_filter, "value", None)
            if (
                value is None
                or _FILTER_OPERATORS[type(base_filter)](value, operand) == is_negated
            ):
                return False
        return True

    def _value(self, fields: Fields, name: str) -> str | int | None:
        text = fields.get(name.lower())
        if text is not None and isinstance(self.schema[name].dataType, LongType):
            return int(text) if text.removeprefix("-").isdecimal() else None
        return text


@dataclass
class _WarcCommitMessage(datasource.WriterCommitMessage):
    names: list[str]


@dataclass
class WarcWriter(datasource.DataSourceArrowWriter):
    """Writes hidden staging files and renames those of successful task attempts on commit."""

    path: str
    file_bytes: int

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _WarcCommitMessage:
        file_system, output_dir = _resolve_path(self.path)
        file_system.create_dir(output_dir)
        records = (_encode_row(row) for batch in iterator for row in batch.to_pylist())
        names = []
        for first_record in records:
            names.append(f"part-{uuid.uuid4().hex}.warc.gz")
            staging_path = f"{output_dir}/_{names[-1]}"
            with file_system.open_output_stream(
                staging_path, None, _BATCH_BYTES
            ) as file:
                for record in chain([first_record], records):
                    file.write(record)
                    if file.tell() >= self.file_bytes:
                        break
        return _WarcCommitMessage(names)

    def commit(self, messages: list[_WarcCommitMessage]) -> None:
        file_system, output_dir = _resolve_path(self.path)
        file_system.create_dir(output_dir)
        for message in messages:
            for name in message.names:
                file_system.move(f"{output_dir}/_{name}", f"{output_dir}/{name}")


def _encode_row(row: dict) -> bytes:
    header, payload = (row.pop(name, None) for name in _BLOCK_COLUMNS)
    encoded_header = b"" if header is None else header.encode() + b"\r\n\r\n"
    return encode_record(row, encoded_header + (payload or b""))


def _is_header_filter(condition: datasource.Filter) -> bool:
    base_filter = (
        condition.child if isinstance(condition, datasource.Not) else condition
    )
    if isinstance(base_filter, datasource.In) and None in base_filter.value:
        return False
    return (
        type(base_filter) in _FILTER_OPERATORS
        and base_filter.attribute[0] not in _BLOCK_COLUMNS
    )


def _resolve_path(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(
        path if urlsplit(path).scheme else os.path.abspath(path)
    )


def _list_archives(path: str) -> list[fs.FileInfo]:
    file_system, location = _resolve_path(path)
    if (file_info := file_system.get_file_info(location)).is_file:
        return [file_info]
    return [
        file
        for file in file_system.get_file_info(fs.FileSelector(location, recursive=True))
        if file.base_name.endswith((".warc", ".warc.gz"))
        and file.base_name[0] not in "._"
    ]
