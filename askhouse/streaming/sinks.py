"""Streaming sinks with exactly-once output to files or tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from askhouse.settings import STATE_PARTITIONS, session_options
from askhouse.storage.scratch import materialize, scratch_scope
from askhouse.storage.table import Table

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_STATE_PROVIDER = f"{_STATE_STORE_PREFIX}.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@dataclass(frozen=True)
class Schedule:
    """Checkpoint location and trigger interval for a streaming query.

    With an interval such as ``"5 minutes"``, the query keeps running. Without one, it processes
    the available files and stops, which suits nightly exports.
    """

    checkpoint: str
    every: str | None = None

    def start(
        self, spark: SparkSession, writer: DataStreamWriter, stateful: bool = True
    ) -> StreamingQuery:
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        # A streaming query copies the session configuration at startup.
        with session_options(spark, self._state_options(spark) if stateful else {}):
            return (
                writer.option("checkpointLocation", self.checkpoint)
                .trigger(**trigger)
                .start()
            )

    def _state_options(self, spark: SparkSession) -> dict[str, str | int | bool]:
        defaults = {
            _STATE_PROVIDER: _ROCKSDB,
            # Changelogs speed up each batch, but must be replayed on every restart.
            f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": bool(
                self.every
            ),
            # Tracking the state row count requires a read before every write.
            f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": False,
            # Use one state store per partition for joins instead of four.
            "spark.sql.streaming.join.stateFormatVersion": 3,
        }
        if spark.conf.get(_STATE_PROVIDER, _ROCKSDB) != _ROCKSDB:
            defaults = {}
        unset = {
            key: value
            for key, value in defaults.items()
            if spark.conf.get(key, None) is None
        }
        num_partitions = (
            STATE_PARTITIONS.get(spark) or spark.sparkContext.defaultParallelism
        )
        return {**unset, "spark.sql.shuffle.partitions": num_partitions}


def append_files(
    df: DataFrame, path: str, schedule: Schedule, partition_by: str | None = None
) -> StreamingQuery:
    """Append a stream to a Parquet folder. Spark readers see only committed batches."""
    writer = df.writeStream.format("parquet").option("path", path)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    return schedule.start(df.sparkSession, writer)


def for_each_batch(
    df: DataFrame,
    write_batch: Callable[[DataFrame], None],
    schedule: Schedule,
    stateful: bool = False,
) -> StreamingQuery:
    """Call ``write_batch`` on each batch. It must be idempotent, as the last batch may be replayed.

    For ``stateful`` aggregations, each batch contains only the aggregates that changed.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with scratch_scope():
            write_batch(batch_df)

    writer = df.writeStream.outputMode("update").foreachBatch(process_batch)
    return schedule.start(df.sparkSession, writer, stateful)


def for_each_batch_idempotent(
    df: DataFrame,
    table: Table,
    write_batch: Callable[[DataFrame, dict[str, int]], None],
    schedule: Schedule,
) -> StreamingQuery:
    """Call ``write_batch`` on each batch that has not yet been committed to the table.

    ``write_batch`` must make a single write that includes the given progress, used to detect
    replays. The batch is materialized in the table's session, so it can be read more than once
    and with adaptive query execution, which stateful streams disable.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query id is created with the checkpoint and is stable across restarts.
        query_id = table.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        last_committed_id = table.progress().get(query_id, -1)
        if (
            table.exists() != (last_committed_id >= 0)
            or batch_id > last_committed_id + 1
        ):
            raise RuntimeError(
                f"Table {table.path} is gone or belongs to another checkpoint"
            )
        with scratch_scope():
            # Consume replayed batches too, or the stream's state would not advance.
            batch_df = materialize(batch_df, table.spark)
            if batch_id > last_committed_id:
                write_batch(batch_df, {query_id: batch_id})

    return schedule.start(df.sparkSession, df.writeStream.foreachBatch(process_batch))
