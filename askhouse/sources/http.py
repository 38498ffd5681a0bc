"""Distributed reader for Parquet files served over HTTP.

Spark's built-in reader needs a file system that supports listing and seeking. This reader fetches
only footers during planning, and each task fetches its own row groups with range requests.
"""

import io
from collections.abc import Iterator
from dataclasses import dataclass
from http import HTTPStatus
from urllib.request import Request, urlopen

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

_TIMEOUT_SECONDS = 120

# Spark has no unsigned integers, so widen them to the types its built-in Parquet reader uses.
_SIGNED_TYPES = {
    pa.uint8(): pa.int16(),
    pa.uint16(): pa.int32(),
    pa.uint32(): pa.int64(),
    pa.uint64(): pa.decimal128(20, 0),
}


@dataclass(frozen=True)
class RemoteFile:
    """A specific version of a remote file, identified by its ETag when available."""

    url: str
    size: int
    etag: str | None = None

    @classmethod
    def at(cls, url: str) -> "RemoteFile":
        with urlopen(Request(url, method="HEAD"), timeout=_TIMEOUT_SECONDS) as response:
            return cls(
                url,
                int(response.headers["Content-Length"]),
                response.headers.get("ETag"),
            )

    def fetch(self, start: int, length: int) -> bytes:
        """Fetch a byte range. Errors propagate so that Spark retries the task."""
        request = Request(
            self.url, headers={"Range": f"bytes={start}-{start + length - 1}"}
        )
        with urlopen(request, timeout=_TIMEOUT_SECONDS) as response:
            if response.headers.get("ETag") != self.etag:
                raise OSError(f"{self.url} changed while it was being read")
            if self.url.startswith("file:"):
                response.seek(start)
            elif start and response.status != HTTPStatus.PARTIAL_CONTENT:
                raise OSError(
                    f"{self.url} is not served in ranges; copy it to shared storage"
                )
            data = response.read(length)
        if len(data) != length:
            raise OSError(
                f"{self.url} gave {len(data)} of {length} bytes at offset {start}"
            )
        return data

    def open_parquet(self) -> pq.ParquetFile:
        return pq.ParquetFile(_SeekableReader(self), coerce_int96_timestamp_unit="us")


class _SeekableReader(io.RawIOBase):
    """A seekable file object over a remote file."""

    def __init__(self, file: RemoteFile):
        self._file = file
        self._position = 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        origins = {
            io.SEEK_SET: 0,
            io.SEEK_CUR: self._position,
            io.SEEK_END: self._file.size,
        }
        self._position = origins[whence] + offset
        return self._position

    def read(self, size: int = -1) -> bytes:
        remaining = self._file.size - self._position
        length = remaining if size < 0 else min(size, remaining)
        data = self._file.fetch(self._position, length) if length > 0 else b""
        self._position += len(data)
        return data


def read_http_parquet(
    spark: SparkSession,
    *urls: str,
    task_bytes: int = 128 << 20,
    batch_rows: int = 50_000,
) -> DataFrame:
    """Read remote Parquet files in full, with about ``task_bytes`` of uncompressed data per task.

    The files are treated as one dataset and must have the same schema.
    """
    if not urls:
        raise ValueError("Give at least one URL")
    schema, splits = None, []
    for file in map(RemoteFile.at, urls):
        footer = file.open_parquet()
        if schema is None:
            schema = _schema_from_footer(footer)
        elif _schema_from_footer(footer) != schema:
            raise ValueError(f"{file.url} has other columns than {urls[0]}")
        splits += [
            (file, groups) for groups in _split_row_groups(footer.metadata, task_bytes)
        ]
    arrow_schema = to_arrow_schema(schema)

    def read_splits(
        index_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for index_batch in index_batches:
            for index in index_batch.column(0).to_pylist():
                part_file, row_groups = splits[index]
                for batch in part_file.open_parquet().iter_batches(
                    batch_rows, row_groups
                ):
                    yield batch.cast(arrow_schema)

    return spark.range(len(splits), numPartitions=max(len(splits), 1)).mapInArrow(
        read_splits, schema
    )


def _schema_from_footer(footer: pq.ParquetFile) -> StructType:
    leaf_types = (leaf.physical_type for leaf in footer.schema)
    fields = [
        (field.name, _to_spark_compatible_type(field.type, leaf_types))
        for field in footer.schema_arrow
    ]
    return from_arrow_schema(pa.schema(fields), prefer_timestamp_ntz=True)


def _to_spark_compatible_type(
    kind: pa.DataType, leaf_types: Iterator[str]
) -> pa.DataType:
    """Convert an Arrow type to match Spark's reader, consuming one physical type per leaf."""
    if pa.types.is_struct(kind):
        return pa.struct(
            [
                (field.name, _to_spark_compatible_type(field.type, leaf_types))
                for field in kind
            ]
        )
    if pa.types.is_map(kind):
        return pa.map_(
            *(
                _to_spark_compatible_type(child, leaf_types)
                for child in (kind.key_type, kind.item_type)
            )
        )
    if pa.types.is_nested(kind):
        return pa.list_(_to_spark_compatible_type(kind.value_type, leaf_types))
    return (
        pa.timestamp("us", "UTC")
        if next(leaf_types) == "INT96"
        else _SIGNED_TYPES.get(kind, kind)
    )


def _split_row_groups(metadata: pq.FileMetaData, task_bytes: int) -> list[list[int]]:
    splits: dict[int, list[int]] = {}
    offset = 0
    for index in range(metadata.num_row_groups):
        splits.setdefault(offset // task_bytes, []).append(index)
        offset += metadata.row_group(index).total_byte_size
    return list(splits.values())
