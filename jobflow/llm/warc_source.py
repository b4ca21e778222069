"""The ``warc`` Spark data source, for any file system that pyarrow supports.

Partitions are planned by size: small files are packed together, and large gzip files are split into byte
ranges. Filters on the record type and other headers are pushed down: a task parses each record's headers
first and skips the content block unless the record matches.
"""

import io
import operator
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import pairwise
from math import ceil
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import datasource as api
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from jobflow.llm.warc_records import (
    Record,
    encode_record,
    iter_records,
    iter_records_in_range,
)

# Headers always exposed as columns. The ``headers`` option adds more, also with snake_case column names.
HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
}
_OTHER_COLUMNS = {
    "content_length": pa.int64(),
    "headers": pa.map_(pa.string(), pa.string()),
    "file": pa.string(),
    "http_head": pa.string(),
    "payload": pa.binary(),
}
_BLOCK_COLUMNS = ("http_head", "payload")
_COMPARISONS = {
    api.EqualTo: operator.eq,
    api.GreaterThan: operator.gt,
    api.GreaterThanOrEqual: operator.ge,
    api.LessThan: operator.lt,
    api.LessThanOrEqual: operator.le,
    api.StringStartsWith: str.startswith,
    api.StringEndsWith: str.endswith,
    api.StringContains: operator.contains,
}
_BATCH_BYTES = 4 * 2**20


class WarcSource(api.DataSource):
    """Data source that reads and appends to ``path``, a file or a directory of ``*.warc`` and ``*.warc.gz`` files.

    Read options are ``headers`` (extra header columns, comma-separated), ``blocks`` (false omits http_head and
    payload and skips all content blocks) and ``partitionBytes``. Corrupt files raise an error. Write options are
    ``fileBytes`` and ``level`` (gzip compression level). Writes accept the read schema; only record_type is required.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> StructType:
        include_blocks = self.options.get("blocks", "true").lower() == "true"
        columns = dict.fromkeys(self._header_columns(), pa.string()) | _OTHER_COLUMNS
        return from_arrow_schema(
            pa.schema(
                [
                    field
                    for field in columns.items()
                    if include_blocks or field[0] not in _BLOCK_COLUMNS
                ]
            )
        )

    def reader(self, schema: StructType) -> "WarcReader":
        partition_bytes = int(self.options.get("partitionBytes", 128 * 2**20))
        return WarcReader(
            self.options["path"], schema.names, self._header_columns(), partition_bytes
        )

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError(
                "archives are never overwritten; append, or write to a new folder"
            )
        file_bytes = int(self.options.get("fileBytes", 128 * 2**20))
        level = int(self.options.get("level", 1))
        return WarcWriter(self.options["path"], file_bytes, level)

    def _header_columns(self) -> dict[str, str]:
        extra_headers = self.options.get("headers", "").replace(",", " ").split()
        return HEADER_COLUMNS | {
            name.lower().replace("-", "_"): name for name in extra_headers
        }


@dataclass(frozen=True)
class _FileSplit:
    path: str
    start: int
    end: int
    is_whole: bool


class WarcReader(api.DataSourceReader):
    def __init__(
        self,
        path: str,
        columns: list[str],
        header_columns: dict[str, str],
        partition_bytes: int,
    ):
        self._path = path
        self._partition_bytes = partition_bytes
        self._schema = pa.schema(
            [(name, _OTHER_COLUMNS.get(name, pa.string())) for name in columns]
        )
        self._header_of = {
            column: header.lower() for column, header in header_columns.items()
        }
        self._conditions: list[api.Filter] = []

    def pushFilters(self, filters: list[api.Filter]) -> list[api.Filter]:
        pushdown_columns = [(name,) for name in (*self._header_of, "content_length")]
        self._conditions = [
            f for f in filters if getattr(f, "child", f).attribute in pushdown_columns
        ]
        return [f for f in filters if f not in self._conditions]

    def partitions(self) -> list[api.InputPartition]:
        """Pack file splits into partitions, largest first, so that small splits share a partition."""
        filesystem, path = _resolve_path(self._path)
        files = [filesystem.get_file_info(path)]
        if not files[0].is_file:
            entries = filesystem.get_file_info(fs.FileSelector(path, recursive=True))
            files = [
                file
                for file in entries
                if file.is_file and file.path.endswith((".warc", ".warc.gz"))
            ]
        splits = [
            split
            for file in files
            for split in _split_file(file, self._partition_bytes)
        ]
        groups, remaining_bytes = [], -1
        for split in sorted(
            splits, key=lambda split: (split.start - split.end, split.path, split.start)
        ):
            if split.end - split.start > remaining_bytes:
                groups.append([])
                remaining_bytes = self._partition_bytes
            groups[-1].append(split)
            remaining_bytes -= split.end - split.start
        return [api.InputPartition(group) for group in groups or [[]]]

    def read(self, partition: api.InputPartition) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for row in self._rows(partition.value):
            rows.append(row)
            batch_bytes += 1024 + len(row.get("payload", b""))
            if batch_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, self._schema)
                rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self._schema)

    def _rows(self, splits: list[_FileSplit]) -> Iterator[dict]:
        filesystem, _ = _resolve_path(self._path)
        needs_block = any(name in self._schema.names for name in _BLOCK_COLUMNS)
        for split in splits:
            with io.BufferedReader(
                filesystem.open_input_file(split.path), 2**20
            ) as file:
                try:
                    for record in (
                        iter_records(file)
                        if split.is_whole
                        else iter_records_in_range(file, split.start, split.end)
                    ):
                        row = self._header_row(record, split.path)
                        if all(
                            _evaluate_filter(condition, row)
                            for condition in self._conditions
                        ):
                            yield (
                                row | dict(zip(_BLOCK_COLUMNS, record.read()))
                                if needs_block
                                else row
                            )
                except (ValueError, EOFError, zlib.error) as error:
                    raise ValueError(f"{split.path}: {error}") from error

    def _header_row(self, record: Record, path: str) -> dict:
        row = {
            column: record.headers.get(header)
            for column, header in self._header_of.items()
        }
        return row | {
            "content_length": record.length,
            "headers": record.headers,
            "file": path,
        }


@dataclass
class _StagedFiles(api.WriterCommitMessage):
    paths: list[str]


class WarcWriter(api.DataSourceArrowWriter):
    """Writer that stages ``.draft`` files, which readers ignore. Commit renames only those of successful attempts."""

    def __init__(self, path: str, file_bytes: int, level: int):
        self._path = path
        self._file_bytes = file_bytes
        self._level = level
        self._now = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _StagedFiles:
        filesystem, output_dir = _resolve_path(self._path)
        filesystem.create_dir(output_dir)
        members = (
            self._encode(row) for batch in iterator for row in _iter_row_dicts(batch)
        )
        paths = []
        for first_member in members:
            paths.append(f"{output_dir}/{uuid4().hex}.warc.gz.draft")
            with filesystem.open_output_stream(
                paths[-1], compression=None, buffer_size=2**20
            ) as file:
                bytes_written = file.write(first_member)
                while bytes_written < self._file_bytes and (
                    member := next(members, None)
                ):
                    bytes_written += file.write(member)
        return _StagedFiles(paths)

    def commit(self, messages: list[_StagedFiles]) -> None:
        filesystem, output_dir = _resolve_path(self._path)
        filesystem.create_dir(output_dir)
        for message in messages:
            for path in message.paths:
                filesystem.move(path, path.removesuffix(".draft"))

    def abort(self, messages: list[_StagedFiles | None]) -> None:
        filesystem, _ = _resolve_path(self._path)
        for message in filter(None, messages):
            for path in message.paths:
                filesystem.delete_file(path)

    def _encode(self, row: dict) -> bytes:
        if not row.get("record_type"):
            raise ValueError("every WARC record needs a record_type")
        row |= {
            "record_id": row.get("record_id") or f"<urn:uuid:{uuid4()}>",
            "date": row.get("date") or self._now,
        }
        headers = {
            header: row[column]
            for column, header in HEADER_COLUMNS.items()
            if row.get(column) is not None
        }
        reserved_headers = {"content-length", *map(str.lower, headers)}
        for name, value in row.get("headers") or ():
            if value is not None and name.lower() not in reserved_headers:
                headers[name] = value
        http_head = (
            b""
            if row.get("http_head") is None
            else row["http_head"].encode("latin-1") + b"\r\n\r\n"
        )
        return encode_record(
            headers, http_head + (row.get("payload") or b""), self._level
        )


def _split_file(file: fs.FileInfo, max_bytes: int) -> list[_FileSplit]:
    """Split a gzip file into evenly sized byte ranges.

    Uncompressed files are not splittable, because a payload can be indistinguishable from a record.
    """
    num_splits = max(ceil(file.size / max_bytes), 1) if file.path.endswith(".gz") else 1
    boundaries = [file.size * i // num_splits for i in range(num_splits + 1)]
    return [
        _FileSplit(file.path, start, end, num_splits == 1)
        for start, end in pairwise(boundaries)
    ]


def _iter_row_dicts(batch: pa.RecordBatch) -> Iterator[dict]:
    for start in range(0, len(batch), 256):
        yield from batch.slice(start, 256).to_pylist()


def _resolve_path(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve an absolute Hadoop-style path to a pyarrow file system and the path within it."""
    scheme, separator, rest = path.partition(":/")
    if not separator or "/" in scheme:
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:/{quote(rest, safe='/:@')}"
    )


def _evaluate_filter(condition: api.Filter, row: dict) -> bool | None:
    """Evaluate a filter on ``row`` using SQL three-valued logic, where a comparison with null returns None."""
    if isinstance(condition, api.Not):
        child_result = _evaluate_filter(condition.child, row)
        return None if child_result is None else not child_result
    value = row[condition.attribute[0]]
    if isinstance(condition, api.IsNull | api.IsNotNull):
        return (value is None) == isinstance(condition, api.IsNull)
    if isinstance(condition, api.EqualNullSafe):
        return value == condition.value
    if value is None or condition.value is None:
        return None
    if isinstance(condition, api.In):
        return value in condition.value or (None if None in condition.value else False)
    return _COMPARISONS[type(condition)](value, condition.value)
