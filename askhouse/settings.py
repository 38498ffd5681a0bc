"""Performance settings read from the session configuration. None of them affects results."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession


class Setting(NamedTuple):
    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# A hot key is split into shards of about this many rows. Keys with fewer rows are never split.
ROWS_PER_SHARD = Setting("spark.askhouse.rowsPerShard", 50_000)

# Maximum rows in a table's patches, as a percentage of its row count. A larger change rewrites
# the table instead. Higher values make writes cheaper and reads more expensive.
PATCH_PERCENT = Setting("spark.askhouse.patchPercent", 33)

# Maximum number of tables loaded concurrently within a layer.
CONCURRENT_LOADS = Setting("spark.askhouse.concurrentLoads", 8)

# Number of state partitions for a new stream; 0 means one per core. Unlike shuffle partitions,
# these are never coalesced, and each has a state store that every micro-batch must commit.
STATE_PARTITIONS = Setting("spark.askhouse.statePartitions", 0)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def parquet_codec(spark: SparkSession) -> str:
    """Return the session's Parquet codec, defaulting to zstd, which compresses text well."""
    return spark.conf.get("spark.sql.parquet.compression.codec", "zstd")


@contextmanager
def session_options(
    spark: SparkSession, options: Mapping[str, str | int | bool]
) -> Iterator[None]:
    """Temporarily set session options, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in options}
    for key, value in options.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def small_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily reduce the input split size, unless the session sets it explicitly.

    Text is about ten times larger in memory, so sorting a default-sized partition would spill.
    """
    key = "spark.sql.files.maxPartitionBytes"
    return session_options(spark, {} if spark.conf.get(key, None) else {key: "32m"})
