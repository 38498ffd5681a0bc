"""Mitigate data skew by detecting hot keys and salting them across shards."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from askhouse.settings import ROWS_PER_SHARD, shuffle_partitions

SHARD = "_shard"

# Caps the data collected and broadcast. Any key beyond this limit holds under 0.1% of the rows
# and is still processed correctly, just without salting.
_MAX_HOT_KEYS = 1000
_MAX_SHARDS_PER_PARTITION = 8
_SAMPLES_PER_SHARD = 100
_HASH_RANGE = 2.0**64


def hash_sample_predicate(spark: SparkSession, row_id_col: str) -> Column:
    """Return a predicate that samples rows with a low ``row_id_col`` hash for size estimation.

    Unlike a random sample, Spark pushes this filter down to the scan, below any deduplication by
    the same column.
    """
    return F.xxhash64(
        row_id_col
    ) / _HASH_RANGE + 0.5 <= _SAMPLES_PER_SHARD / ROWS_PER_SHARD.get(spark)


@dataclass(frozen=True)
class HotKeys:
    """The skewed values of the ``key`` column. Falsy when there are none.

    Hot keys affect only how rows are partitioned, never the result.
    """

    key: str
    shard_counts: DataFrame | None

    def __bool__(self) -> bool:
        return self.shard_counts is not None

    @classmethod
    def find(
        cls,
        df: DataFrame,
        key: str,
        row_id_col: str,
        max_rows_per_key: int | None = None,
    ) -> HotKeys:
        """Detect keys larger than both a shard and an average partition, in one sampling job.

        ``row_id_col`` must be unique within a key; see :func:`hash_sample_predicate`.
        ``max_rows_per_key`` is a known upper bound; the job is skipped if it fits in one shard.
        """
        spark = df.sparkSession
        rows_per_shard = ROWS_PER_SHARD.get(spark)
        num_partitions = shuffle_partitions(spark)
        if max_rows_per_key is not None and max_rows_per_key <= rows_per_shard:
            return cls(key, None)

        sample_df = df.filter(hash_sample_predicate(spark, row_id_col)).select(
            F.col(key).alias("_hot_key")
        )
        num_shards = F.ceil(
            F.count("*") / min(rows_per_shard, _SAMPLES_PER_SHARD)
        ).cast("int")
        key_sizes = sample_df.rollup("_hot_key").agg(
            num_shards.alias("_shards"), F.grouping_id().alias("_is_total")
        )
        largest_keys = key_sizes.orderBy(F.desc("_is_total"), F.desc("_shards")).limit(
            1 + _MAX_HOT_KEYS
        )
        arrow_table = largest_keys.drop("_is_total").toArrow()
        total_shards, *shard_counts = arrow_table["_shards"].to_pylist() or [0]
        num_hot_keys = sum(
            count > max(1, total_shards / num_partitions) for count in shard_counts
        )
        if not num_hot_keys:
            return cls(key, None)
        capped_shards = F.least(
            "_shards", F.lit(_MAX_SHARDS_PER_PARTITION * num_partitions)
        )
        hot_keys_df = spark.createDataFrame(arrow_table.slice(1, num_hot_keys))
        return cls(key, hot_keys_df.withColumn("_shards", capped_shards))

    def mark(self, df: DataFrame) -> DataFrame:
        """Add ``_shards``, the shard count for the row's key (1 for non-skewed keys)."""
        is_hot = F.col(self.key).eqNullSafe(F.col("_hot_key"))
        joined_df = df.join(F.broadcast(self.shard_counts), is_hot, "left")
        return joined_df.withColumn("_shards", F.coalesce("_shards", F.lit(1))).drop(
            "_hot_key"
        )

    def scatter(self, df: DataFrame, row_id_col: str) -> DataFrame:
        """Salt each row with one of its key's shard ids, deterministically across task retries."""
        if not self:
            return df
        return (
            self.mark(df)
            .withColumn(SHARD, F.pmod(F.hash(row_id_col), "_shards"))
            .drop("_shards")
        )

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per shard of its key."""
        if not self:
            return df
        shard_ids = F.explode(F.sequence(F.lit(0), F.col("_shards") - 1))
        return self.mark(df).withColumn(SHARD, shard_ids).drop("_shards")

    @property
    def join_columns(self) -> list[str]:
        """The join keys between the salted and replicated sides."""
        return [self.key, SHARD] if self else [self.key]
