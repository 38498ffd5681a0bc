"""Deterministic shuffling of rows into equal-sized shards, using only DataFrame functions.

Rows are numbered in key order and a Feistel network permutes the row numbers. A row's shard and
slot are the remainder and quotient of its permuted number, so no per-shard sort or count is needed.
"""

from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from askhouse.functions.names import column
from askhouse.operators.dedup import to_sortable
from askhouse.storage.scratch import materialize_and_count

_FEISTEL_ROUNDS = 6
# monotonically_increasing_id stores the row index in this many low bits and the partition id above.
_ROW_BITS = 33


def assign_shards(
    df: DataFrame, num_shards: int, key: str = "doc_id", seed: int = 0
) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot``, its consecutive 0-based position in the shard.

    Shard sizes differ by at most one row. The result depends only on the rows and the seed, not on
    input order or partitioning. Null keys sort first, ties are broken by a hash of the whole row,
    and each duplicate row gets its own slot. Existing ``shard`` or ``slot`` columns are replaced;
    all other columns pass through unchanged, regardless of type.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    numbered, num_rows = _number_rows(df, key)
    shuffled = numbered.select(
        "row", permute(F.col("number"), num_rows, seed).alias("place")
    )
    row = F.col("row").withField("shard", (F.col("place") % num_shards).cast("int"))
    row = row.withField("slot", _quotient(F.col("place"), num_shards))
    return shuffled.select(row.alias("row")).select("row.*")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard. Reading a shard's files by name yields slot order."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def permute(index: Column, domain_size: int, seed: int) -> Column:
    """Map ``index`` through a pseudo-random permutation of 0 to ``domain_size - 1``.

    The Feistel network permutes the smallest square domain that covers this range (Black and
    Rogaway, 2002). Out-of-range results are re-encrypted until they are in range (cycle walking),
    which takes at most as many steps as the square has extra values.
    """
    radix = isqrt(max(domain_size - 1, 0)) + 1

    def feistel_round(value: Column, round_number: Column) -> Column:
        left = _quotient(value, radix)
        right = value % radix
        round_hash = F.pmod(
            F.xxhash64(F.lit(seed).cast("long"), round_number, right), radix
        )
        return right * radix + (left + round_hash) % radix

    def encrypt(value: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(1), F.lit(_FEISTEL_ROUNDS)), value, feistel_round
        )

    def cycle_walk(value: Column, _step: Column) -> Column:
        return F.when(value < domain_size, value).otherwise(encrypt(value))

    result = encrypt(index.cast("long"))
    steps = F.array_repeat(index, radix * radix - domain_size)
    return F.when(result < domain_size, result).otherwise(
        F.aggregate(steps, result, cycle_walk)
    )


def _quotient(value: Column, divisor: int) -> Column:
    return F.call_function("div", value, F.lit(divisor))


def _number_rows(df: DataFrame, key: str) -> tuple[DataFrame, int]:
    """Return each row as a ``row`` struct with a 0-based ``number``, and the total row count."""
    wrapped = df.select(column(key).alias("key"), F.struct("*").alias("row"))
    row_hash = F.xxhash64(to_sortable(F.col("row"), df.schema))
    # Duplicate rows are interchangeable, so the source partition id can spread them across ranges.
    with_sort_keys = wrapped.withColumns(
        {"content": row_hash, "origin": F.spark_partition_id()}
    )
    partitioned = with_sort_keys.repartitionByRange("key", "content", "origin")
    with_ids, num_rows = materialize_and_count(
        partitioned.sortWithinPartitions("key", "content")
        .select("row", F.monotonically_increasing_id().alias("id"))
        .withColumn("part", F.shiftright("id", _ROW_BITS))
    )
    # There is one row per shuffle partition, so the global window and the broadcast stay small.
    partition_sizes = with_ids.groupBy("part").count()
    rows_before = F.sum("count").over(Window.orderBy("part")) - F.col("count")
    offsets = F.broadcast(partition_sizes.select("part", rows_before.alias("start")))
    row_number = F.col("start") + F.col("id") % (1 << _ROW_BITS)
    return (
        with_ids.join(offsets, "part").select("row", row_number.alias("number")),
        num_rows,
    )
