"""Completeness, referential integrity and reconciliation reports for the curated tables."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from askhouse.metrics.activity import vote_stats_per_post
from askhouse.metrics.inputs import get_rejection_rules, updown_votes
from askhouse.operators.aggregates import sum_or_zero
from askhouse.operators.joins import union_all
from askhouse.settings import shuffle_partitions

# For each table, its foreign key columns and the tables they reference.
FOREIGN_KEYS = {
    "posts": {
        "parent_id": "posts",
        "accepted_answer_id": "posts",
        "owner_user_id": "users",
        "last_editor_user_id": "users",
    },
    "votes": {"post_id": "posts", "user_id": "users"},
    "comments": {"post_id": "posts", "user_id": "users"},
    "posthistory": {"post_id": "posts", "user_id": "users"},
    "badges": {"user_id": "users"},
    "postlinks": {"post_id": "posts", "related_post_id": "posts"},
}


def find_rejected_records(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the records excluded from gold metrics, with the first matching rejection reason."""

    def label_records(table: str, df: DataFrame) -> DataFrame:
        reason = F.coalesce(
            *(F.when(rule, name) for name, rule in get_rejection_rules(table).items())
        )
        return df.select(F.lit(table).alias("table_name"), "id", reason.alias("reason"))

    return union_all(label_records(*item) for item in tables.items()).dropna(
        subset="reason"
    )


def audit_foreign_keys(
    tables: Mapping[str, DataFrame],
    foreign_keys: Mapping[str, Mapping[str, str]] = FOREIGN_KEYS,
) -> DataFrame:
    """Count null and orphaned references for each foreign key.

    Foreign and primary key values are unioned and aggregated together. This avoids a join that a
    popular post could skew, and scans every table once.

    The aggregation buffer holds a counter per foreign key for each id, so it is much larger than
    an input row. Adaptive query execution sizes tasks by input size, so the rows are first
    repartitioned evenly across all shuffle partitions.
    """
    fks = [
        (table, *fk)
        for table, columns in foreign_keys.items()
        for fk in columns.items()
    ]
    targets = sorted({target for *_, target in fks})
    key_columns = [*fks, *((target, "id", target) for target in targets)]
    num_partitions = shuffle_partitions(tables[targets[0]].sparkSession)

    def unpivot_keys(table: str) -> DataFrame:
        key_structs = (
            F.struct(
                F.lit(index), F.lit(targets.index(target)), F.col(name).cast("long")
            )
            for index, (source_table, name, target) in enumerate(key_columns)
            if source_table == table
        )
        df = tables[table]
        row_hash = F.hash("id") if "id" in df.columns else F.hash(*foreign_keys[table])
        df = df.select(
            F.inline(F.array(*key_structs)), F.pmod(row_hash, num_partitions)
        )
        return df.toDF("source", "target", "id", "task")

    key_index = F.col("source")
    ref_counts = (
        union_all(map(unpivot_keys, dict.fromkeys(table for table, *_ in key_columns)))
        .repartitionById(num_partitions, "task")
        .groupBy("id", "target")
        .agg(
            F.bool_or(key_index >= len(fks)).alias("known"),
            *(
                F.count_if(key_index == index).alias(f"uses{index}")
                for index in range(len(fks))
            ),
        )
    )

    def audit_key(index: int, table: str, name: str) -> Column:
        ref_count = F.col(f"uses{index}")
        is_orphan = F.isnotnull("id") & ~F.col("known")
        return F.struct(
            F.lit(f"{table}.{name}").alias("reference"),
            sum_or_zero(ref_count).alias("num_rows"),
            sum_or_zero(F.when(F.isnull("id"), ref_count)).alias("null_refs"),
            sum_or_zero(F.when(is_orphan, ref_count)).alias("orphan_refs"),
            F.count_if(is_orphan & (ref_count > 0)).alias("missing_ids"),
        )

    audits = F.array(
        *(audit_key(index, table, name) for index, (table, name, _) in enumerate(fks))
    )
    return ref_counts.agg(audits.alias("audits")).select(F.inline("audits"))


def find_score_mismatches(posts: DataFrame, votes: DataFrame) -> DataFrame:
    """Return the posts whose score does not equal their upvotes minus their downvotes."""
    scores = posts.select(F.col("id").alias("post_id"), "score")
    net_votes = F.coalesce(F.col("upvotes") - F.col("downvotes"), F.lit(0))
    return (
        scores.join(vote_stats_per_post(updown_votes(votes)), "post_id", "left")
        .select("post_id", "score", net_votes.alias("net_votes"))
        .withColumn("difference", F.col("score") - F.col("net_votes"))
        .filter("difference != 0")
    )
