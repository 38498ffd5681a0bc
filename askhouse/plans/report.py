"""Row count reporting for load jobs."""

import logging
from collections.abc import Iterable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

_log = logging.getLogger(__name__)


class RowCount(NamedTuple):
    table_name: str
    # One of "landed", "read", "deduplicated", "filtered", "result" or "purged".
    stage: str
    num_rows: int


def log_row_count(table_name: str, stage: str, num_rows: int) -> RowCount:
    """Log a row count immediately, so it is visible even if the run fails later, and return it."""
    _log.info("%s: %d rows %s", table_name, num_rows, stage)
    return RowCount(table_name, stage, num_rows)


def row_counts_to_df(spark: SparkSession, counts: Iterable[RowCount]) -> DataFrame:
    schema = pa.schema(zip(RowCount._fields, (pa.string(), pa.string(), pa.int64())))
    return spark.createDataFrame(
        pa.Table.from_pylist([row._asdict() for row in counts], schema)
    )
