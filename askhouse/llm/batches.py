"""Helpers to pass rows to Python in size-bounded batches and read Arrow buffers as numpy arrays."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from askhouse.llm.arrays import lengths_to_offsets, run_heads
from askhouse.settings import shuffle_partitions

# Intermediate arrays are tens of times larger than the input text.
SLICE_BYTES = 1 << 20

_GROUPS_PER_PARTITION = 4


def text_or_empty(col_name: str = "text") -> Column:
    """Sanitize a column for Arrow string functions: nulls become empty, invalid bytes U+FFFD."""
    return F.coalesce(F.make_valid_utf8(col_name), F.lit("")).alias(col_name)


def select_ids_and_texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), text_or_empty())


def num_parts(total_size: int | None, part_size: int) -> int:
    """Return how many parts of at most ``part_size`` are needed for ``total_size``, at least 1."""
    return max(1, ceil((total_size or 0) / part_size))


def group_evenly(df: DataFrame, group_col: str, num_groups: int) -> GroupedData:
    """Group by an integer column with values in ``[0, num_groups)``.

    Hash partitioning balances many groups well, but collisions cause skew when there are only a
    few. In that case, each group gets its own partition.
    """
    if num_groups <= _GROUPS_PER_PARTITION * shuffle_partitions(df.sparkSession):
        df = df.repartitionById(num_groups, group_col)
    return df.groupBy(group_col)


def slice_bounds(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Return row slices of about ``size`` bytes each. An individual text is never split."""
    starts = lengths_to_offsets(np.asarray(pc.binary_length(texts)))[:-1]
    split_points = np.flatnonzero(run_heads(starts // size)).tolist()
    return (slice(*bounds) for bounds in pairwise([*split_points, len(texts)]))


def sliced(
    batches: Iterable[pa.RecordBatch], by: str = "text", size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty slices with about ``size`` bytes in the column ``by``."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_bounds(batch[by], size)
    )


def raw_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array without nulls."""
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the segments of ``values`` between consecutive offsets."""
    byte_offsets = (offsets * values.itemsize).astype(np.int64)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )
