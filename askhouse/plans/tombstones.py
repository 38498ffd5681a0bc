"""Tombstones that prevent later loads from reinserting purged records into silver."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from askhouse.model import ANSWER
from askhouse.operators.joins import salted_join, union_all
from askhouse.operators.sieve import KeyBloomFilter, should_use_bloom_filter
from askhouse.operators.upsert import UpsertSpec
from askhouse.storage.layer import AnyTable
from askhouse.storage.scratch import materialize

# A silver table with the table_name and id of every purged record.
TOMBSTONES = "purged_records"

# The tables that a purge cascades to, and their foreign keys to posts.
POST_REFERENCES = {
    "posts": ("parent_id",),
    "votes": ("post_id",),
    "comments": ("post_id",),
    "posthistory": ("post_id",),
    "postlinks": ("post_id", "related_post_id"),
}


def read_purged_ids(tombstones: AnyTable, table: str) -> DataFrame:
    return tombstones.read().filter(F.col("table_name") == table).select("id")


def parent_post_columns(table: str, df: DataFrame) -> list[Column]:
    """Return the foreign keys that post deletes cascade through. In posts, only answers cascade."""
    names = [name for name in POST_REFERENCES[table] if name in df.columns]
    if table == "posts" and "post_type_id" in df.columns:
        return [F.when(F.col("post_type_id") == ANSWER, F.col(name)) for name in names]
    return [F.col(name) for name in names]


def get_post_references(table: str, df: DataFrame) -> DataFrame:
    """Return an (``id``, ``post``) row for each parent post that a record references."""
    parent_id = F.explode(F.array(*parent_post_columns(table, df)).cast("array<long>"))
    return df.select("id", parent_id.alias("post")).dropna(subset="post")


def drop_purged_records(
    table: AnyTable, batch_df: DataFrame, spec: UpsertSpec
) -> DataFrame:
    """Drop all versions of records that were purged or that reference a purged post.

    References are checked on each record's latest version. The result may still contain duplicates.
    """
    tombstones = table.sibling(TOMBSTONES)
    if table.name not in POST_REFERENCES or not tombstones.exists():
        return batch_df
    purged_ids = read_purged_ids(tombstones, table.name)
    purged_posts = read_purged_ids(tombstones, "posts").toDF("_post")
    df, unaffected_dfs = batch_df, []
    if list(spec.keys) == ["id"] and should_use_bloom_filter(
        batch_df, ["id"], batch_df.count()
    ):
        # Only purged records and those with a version referencing a purged post need the joins.
        num_tombstones = tombstones.read().count()
        refs = get_post_references(table.name, batch_df)
        candidates, _ = KeyBloomFilter.of(
            purged_posts, ["_post"], num_tombstones
        ).split(refs, ["post"])
        bloom_filter, _ = KeyBloomFilter.of(
            candidates.select("id").union(purged_ids), ["id"], num_tombstones
        ).written()
        df, *unaffected_dfs = bloom_filter.split(batch_df, ["id"])
    df = spec.one_per_key(df, spec.keys).join(purged_ids, "id", "left_anti")
    for parent_id in parent_post_columns(table.name, batch_df):
        df = salted_join(
            df.withColumn("_post", parent_id), purged_posts, "_post", "id", "left_anti"
        )
    # Materialize because a merge reads its source more than once.
    return union_all([materialize(df.drop("_post")), *unaffected_dfs])
