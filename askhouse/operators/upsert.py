"""Upsert source rows into a target by key, as a pure DataFrame transformation."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from askhouse.functions.names import column
from askhouse.operators.dedup import require_unique
from askhouse.operators.joins import union_all
from askhouse.operators.sieve import KeyBloomFilter, is_plain

OnePerKey = Callable[[DataFrame, Sequence[str]], DataFrame]


@dataclass(frozen=True)
class UpsertSpec:
    """Upsert configuration. Rows are never deleted, and key matching is null-safe.

    A matched row is updated with every source value, including nulls. Columns missing from the
    source keep their target values.
    """

    keys: Sequence[str]
    # Strategy for handling duplicate keys in the source.
    one_per_key: OnePerKey = require_unique
    # Insert defaults for columns missing from the source. Those without a default are null.
    on_insert: Mapping[str, Column] = field(default_factory=dict)
    # If set, a row is updated only when the source has a greater value in this column.
    only_if_greater: str | None = None
    # Hint that the source keys are cheap to rescan and may match only a small part of the table.
    probe_keys: bool = False

    def replaces(self, target_alias: str, source_alias: str) -> Column:
        """Return the update condition for matched rows, given the target and source aliases."""
        if self.only_if_greater is None:
            return F.lit(True)
        target_value, source_value = (
            column(self.only_if_greater, alias)
            for alias in (target_alias, source_alias)
        )
        return target_value.isNull() | (source_value > target_value)


def upsert_rows(
    target: DataFrame, source: DataFrame, spec: UpsertSpec, mark: str | None = None
) -> DataFrame:
    """Return the result of upserting the source into the target.

    ``mark`` names an optional flag column indicating whether the row's key was in the source.
    """
    join_keys = _null_safe_join_keys(target, spec.keys)
    keyed_target = target.withColumns({**join_keys, "_stored": F.lit(True)})
    keyed_source = spec.one_per_key(source.withColumns(join_keys), list(join_keys))
    keyed_source = keyed_source.withColumn("_incoming", F.lit(True))

    is_new = F.isnull("_stored")
    in_source = F.isnotnull("_incoming")
    use_source = in_source & spec.replaces("stored", "incoming")

    def merge_column(name: str) -> Column:
        target_value = column(name, "stored")
        if name in source.columns:
            return (
                F.when(use_source, column(name, "incoming"))
                .otherwise(target_value)
                .alias(name)
            )
        if name in spec.on_insert:
            return (
                F.when(is_new, spec.on_insert[name]).otherwise(target_value).alias(name)
            )
        return target_value

    joined_df = keyed_target.alias("stored").join(
        keyed_source.alias("incoming"), list(join_keys), "full"
    )
    return joined_df.select(
        *map(merge_column, target.columns), *([in_source.alias(mark)] if mark else [])
    )


def upsert_with_bloom_filter(
    target: DataFrame, source: DataFrame, spec: UpsertSpec, num_source_rows: int
) -> tuple[DataFrame, int]:
    """Return the same rows as :func:`upsert_rows`, plus the number of distinct source keys.

    The two sides are first compared by key and 64-bit row hash. Full rows are shuffled only for
    changed or duplicate source keys; new and unchanged rows bypass the shuffle. Both sides are
    scanned three times and must have matching column types.
    """
    key_cols = list(map(column, spec.keys))
    row_hash = _digest(source).alias("_digest")
    hashes_df = union_all(
        df.select(*key_cols, row_hash, F.lit(is_source).alias("_incoming"))
        for df, is_source in ((target, False), (source, True))
    )
    key_stats = hashes_df.groupBy(*key_cols).agg(
        F.count("*").alias("_all"),
        F.count_if("_incoming").alias("_incoming"),
        F.bit_xor("_digest").alias("_difference"),
    )
    is_new = F.expr("_all = 1")
    is_unchanged = F.expr("_all = 2 AND _incoming = 1 AND _difference <=> 0")
    conditions = {
        "_new": is_new,
        "_same": is_unchanged,
        "_contested": ~is_new & ~is_unchanged,
    }
    bloom_filter = KeyBloomFilter.of(
        key_stats.filter("_incoming > 0"), spec.keys, num_source_rows, **conditions
    )
    bloom_filter, num_keys = bloom_filter.written()

    flagged_target, flagged_source = (
        bloom_filter.mark(df, spec.keys) for df in (target, source)
    )
    needs_merge = F.expr("_contested OR _new AND _same")
    merged_df = upsert_rows(
        *(
            df.filter(needs_merge).drop(*conditions)
            for df in (flagged_target, flagged_source)
        ),
        spec,
    )
    missing_cols = set(target.columns) - set(source.columns)
    insert_defaults = {
        name: value for name, value in spec.on_insert.items() if name in missing_cols
    }
    inserts_df = flagged_source.filter(~needs_merge & F.col("_new")).withColumns(
        insert_defaults
    )
    return (
        union_all(
            [
                merged_df,
                flagged_target.filter(~needs_merge).drop(*conditions),
                inserts_df.drop(*conditions),
            ]
        ),
        num_keys,
    )


def _digest(df: DataFrame) -> Column:
    """Return a null-aware row hash, or null if the column types could let it miss a change."""
    if not all(is_plain(field.dataType) for field in df.schema):
        return F.lit(None).cast("long")
    cols = list(map(column, df.columns))
    return F.xxhash64(*(col.isNull() for col in cols), *cols)


def _null_safe_join_keys(df: DataFrame, keys: Sequence[str]) -> dict[str, Column]:
    """Build non-null join columns that are equal exactly when the keys are null-safe equal.

    Joining on ``<=>`` would shuffle the source a second time. Joining on named columns reuses
    the partitioning already produced by ``one_per_key``.
    """
    key_exprs = []
    for key in keys:
        key_col = column(key)
        dtype = df.schema[key].dataType
        if isinstance(dtype, IntegralType | StringType):
            key_exprs += [F.coalesce(key_col, F.lit(0).cast(dtype)), key_col.isNull()]
        else:
            key_exprs.append(F.struct(key_col))
    return {f"_key{index}": expr for index, expr in enumerate(key_exprs)}
