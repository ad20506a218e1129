"""The ``warc`` data source: ``spark.read.format("warc")`` and ``DataFrame.write.format("warc")``.

The reader packs whole files into partitions. Predicates on header columns are pushed down, so the content of
filtered-out records is neither decoded nor buffered. Pass a narrower schema to prune columns: without
``http_head`` and ``payload``, no content is decoded at all. Any additional string column in the schema maps to
the header field of that name, with underscores in place of hyphens, and can also be filtered on.

Spark 4.1 keeps one set of pushed filters per load, so one query's filters would leak into the next query on the
same DataFrame. Pushdown is therefore opt-in through the ``pushdown`` option, which ``read_warc`` enables safely.

Other read options: ``partition_bytes``. Write options: ``file_bytes`` and ``compression_level``, where 0 writes
uncompressed files. Paths are local, or URIs of any file system that Arrow supports.
"""

from __future__ import annotations

import io
import operator
import os
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain
from typing import Any

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import datasource as api
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger.llm.runtime import configure_workers
from skyledger.llm.warc_format import (
    RecordReader,
    WarcError,
    encode_record,
    gzip_member,
    split_http,
)

# Maps string columns to standard WARC header fields.
FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "content_type": "Content-Type",
}
SCHEMA = ", ".join(f"{name} string" for name in FIELDS) + (
    ", content_length bigint, headers map<string, string>, http_head string, payload binary, file string"
)
CONTENT_COLUMNS = {"http_head", "payload"}
SUFFIXES = (".warc", ".warc.gz")
DEFAULT_FILE_BYTES = 128 << 20
DEFAULT_PARTITION_BYTES = 128 << 20
BATCH_BYTES = 4 << 20

_COMPARISONS: dict[type, Callable[[Any, Any], bool]] = {
    api.EqualTo: operator.eq,
    api.GreaterThan: operator.gt,
    api.GreaterThanOrEqual: operator.ge,
    api.LessThan: operator.lt,
    api.LessThanOrEqual: operator.le,
    api.StringStartsWith: str.startswith,
    api.StringEndsWith: str.endswith,
    api.StringContains: operator.contains,
}


def register_warc(spark: SparkSession) -> None:
    """Register the ``warc`` format with the session and enable filter pushdown for Python data sources."""
    configure_workers(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    # Spark resolves formats through the calling thread's active session, which is unset in a new thread.
    spark._jvm.SparkSession.setActiveSession(spark._jsparkSession)
    spark.dataSource.register(WarcDataSource)


def read_warc(
    spark: SparkSession, path: str, where: Column | str = "true", schema: str = SCHEMA
) -> DataFrame:
    """Read the WARC records matching ``where``, pushing down predicates on header columns."""
    register_warc(spark)
    split_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    records = spark.read.load(
        path, "warc", schema, pushdown=True, partition_bytes=split_bytes
    ).where(where)
    # observe() is a pushdown barrier for later filters, so every query on the result pushes the same predicates.
    return records.observe(f"warc_{uuid.uuid4().hex}", F.count("*").alias("records"))


class WarcDataSource(api.DataSource):
    """Data source for WARC web archives, with one row per record."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        partition_bytes = int(
            self.options.get("partition_bytes", DEFAULT_PARTITION_BYTES)
        )
        return WarcReader(
            self._path(),
            schema,
            partition_bytes,
            self.options.get("pushdown", "").lower() == "true",
        )

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError(
                "archives are never overwritten; append to a new folder instead"
            )
        file_bytes = int(self.options.get("file_bytes", DEFAULT_FILE_BYTES))
        return WarcWriter(
            self._path(), file_bytes, int(self.options.get("compression_level", 1))
        )

    def _path(self) -> str:
        if not (path := self.options.get("path")):
            raise ValueError("the warc format needs the path of one file or folder")
        return path if ":" in path.partition("/")[0] else os.path.abspath(path)


@dataclass
class FileGroup(api.InputPartition, api.WriterCommitMessage):
    """The files read or written by a single task."""

    paths: list[str]


class WarcReader(api.DataSourceReader):
    """Reads a file, or a directory of archives recursively, skipping names that start with a dot or underscore.

    A corrupt file raises an error that includes its path. Missing header fields are read as null.
    """

    def __init__(
        self, location: str, schema: StructType, partition_bytes: int, pushdown: bool
    ) -> None:
        self.location = location
        self.schema = schema
        self.partition_bytes = partition_bytes
        self.pushdown = pushdown
        self.filters: list[api.Filter] = []

    def pushFilters(self, filters: list[api.Filter]) -> Iterable[api.Filter]:
        self.filters = [
            predicate
            for predicate in filters
            if self.pushdown and _is_header_predicate(predicate)
        ]
        return [predicate for predicate in filters if predicate not in self.filters]

    def partitions(self) -> list[FileGroup]:
        partitions, current_bytes = [FileGroup([])], 0
        for file in sorted(self._archives(), key=lambda file: file.path):
            if current_bytes and current_bytes + file.size > self.partition_bytes:
                partitions.append(FileGroup([]))
                current_bytes = 0
            partitions[-1].paths.append(file.path)
            current_bytes += file.size
        return partitions

    def read(self, partition: FileGroup) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(self.schema)
        rows, size = [], 0
        for row in chain.from_iterable(map(self._rows, partition.paths)):
            rows.append(row)
            size += 1024 + len(row.get("payload", b""))
            if size >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def _archives(self) -> list[fs.FileInfo]:
        filesystem, path = _resolve_path(self.location)
        if (root_info := filesystem.get_file_info(path)).is_file:
            return [root_info]

        def is_archive(file: fs.FileInfo) -> bool:
            is_hidden = any(
                name.startswith((".", "_"))
                for name in file.path[len(path) :].split("/")
            )
            return file.is_file and file.path.endswith(SUFFIXES) and not is_hidden

        return list(
            filter(
                is_archive,
                filesystem.get_file_info(fs.FileSelector(path, recursive=True)),
            )
        )

    def _rows(self, path: str) -> Iterator[dict[str, Any]]:
        field_map = {
            name: FIELDS.get(name, name.replace("_", "-")).lower()
            for name in self.schema.names
        }
        needs_content = not CONTENT_COLUMNS.isdisjoint(field_map)
        with io.BufferedReader(
            _resolve_path(self.location)[0].open_input_file(path), 1 << 18
        ) as file:
            records = RecordReader(file)
            try:
                for fields in records:
                    row = {
                        name: fields.get(field)
                        for name, field in field_map.items()
                        if name not in CONTENT_COLUMNS
                    }
                    row |= {
                        "content_length": int(fields["content-length"]),
                        "headers": fields,
                        "file": path,
                    }
                    if not all(
                        _evaluate_predicate(predicate, row)
                        for predicate in self.filters
                    ):
                        continue
                    if needs_content:
                        is_http = (
                            fields.get("content-type", "")
                            .lower()
                            .startswith("application/http")
                        )
                        block = records.block()
                        row["http_head"], row["payload"] = (
                            split_http(block) if is_http else (None, block)
                        )
                    yield row
            except WarcError as error:
                raise WarcError(f"{path}: {error}") from error


class WarcWriter(api.DataSourceArrowWriter):
    """Writes rows with any of the reader's columns; only ``record_type`` is required.

    A missing id is generated and a missing date defaults to the current time. Tasks write hidden staging files
    that are renamed on job commit, so retried or lost tasks do not produce duplicate records.
    """

    def __init__(self, location: str, file_bytes: int, level: int) -> None:
        self.location = location
        self.file_bytes = file_bytes
        self.level = level

    def write(self, iterator: Iterator[pa.RecordBatch]) -> FileGroup:
        filesystem, output_dir = _resolve_path(self.location)
        filesystem.create_dir(output_dir)
        records = (self._encode(row) for batch in iterator for row in batch.to_pylist())
        staged = FileGroup([])
        for first_record in records:
            staged.paths.append(
                f"{output_dir}/_{uuid.uuid4().hex}{SUFFIXES[bool(self.level)]}"
            )
            with filesystem.open_output_stream(
                staged.paths[-1], compression=None, buffer_size=1 << 20
            ) as file:
                size = file.write(first_record)
                while size < self.file_bytes and (record := next(records, None)):
                    size += file.write(record)
        return staged

    def commit(self, messages: list[FileGroup | None]) -> None:
        filesystem, output_dir = _resolve_path(self.location)
        filesystem.create_dir(output_dir)
        for path in chain.from_iterable(message.paths for message in messages):
            filesystem.move(path, f"{output_dir}/part{path.rpartition('/')[2]}")

    def abort(self, messages: list[FileGroup | None]) -> None:
        filesystem, _ = _resolve_path(self.location)
        for path in chain.from_iterable(
            message.paths for message in messages if message
        ):
            filesystem.delete_file(path)

    def _encode(self, row: dict[str, Any]) -> bytes:
        if not row.get("record_type"):
            raise ValueError("every record needs a record_type")
        fields = {
            field: row[name]
            for name, field in FIELDS.items()
            if row.get(name) is not None
        }
        reserved = {"content-length", *map(str.lower, FIELDS.values())}
        extra_headers = row.get("headers") or ()
        fields |= {
            key: value
            for key, value in extra_headers
            if value is not None and key.lower() not in reserved
        }
        if "WARC-Record-ID" not in fields:
            fields["WARC-Record-ID"] = f"<{uuid.uuid4().urn}>"
        if "WARC-Date" not in fields:
            fields["WARC-Date"] = f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}"
        head = (
            b""
            if row.get("http_head") is None
            else row["http_head"].encode() + b"\r\n\r\n"
        )
        if head:
            fields.setdefault("Content-Type", "application/http")
        record = encode_record(fields, head + (row.get("payload") or b""))
        return gzip_member(record, self.level) if self.level else record


def _resolve_path(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a location to a file system and path. Accepts Hadoop-style URIs (unescaped, or using ``s3a``)."""
    if location.startswith(("/", "file:")):
        return fs.LocalFileSystem(), "/" + location.removeprefix("file:").strip("/")
    filesystem, path = fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", location))
    return filesystem, path.rstrip("/")


def _is_header_predicate(predicate: api.Filter) -> bool:
    if isinstance(predicate, api.Not):
        return _is_header_predicate(predicate.child)
    is_supported = isinstance(
        predicate, (api.IsNull, api.IsNotNull, api.EqualNullSafe, api.In, *_COMPARISONS)
    )
    return (
        is_supported
        and len(predicate.attribute) == 1
        and predicate.attribute[0] not in CONTENT_COLUMNS
    )


def _evaluate_predicate(predicate: api.Filter, row: dict[str, Any]) -> bool | None:
    """Evaluate a predicate using SQL three-valued logic, where ``None`` means unknown."""
    if isinstance(predicate, api.Not):
        child_result = _evaluate_predicate(predicate.child, row)
        return None if child_result is None else not child_result
    value = row[predicate.attribute[0]]
    if isinstance(predicate, (api.IsNull, api.IsNotNull)):
        return (value is None) == isinstance(predicate, api.IsNull)
    if isinstance(predicate, api.EqualNullSafe):
        return value == predicate.value
    if value is None or predicate.value is None:
        return None
    if isinstance(predicate, api.In):
        return value in predicate.value or (None if None in predicate.value else False)
    return _COMPARISONS[type(predicate)](value, predicate.value)
