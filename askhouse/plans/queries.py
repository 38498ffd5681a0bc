"""Replay an export archive through the bronze, silver and gold jobs.

Each function builds a lake in a scratch directory, simulates historical loads, and returns the
stored result. Use them to dry-run a load, or to see how an upsert affects real data, without
touching a production lake.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askhouse.functions.dates import timestamp_literal
from askhouse.model import LOAD_DATE, TABLES, YEARLY_TABLES
from askhouse.operators.aggregates import count_by
from askhouse.operators.changes import compare_values
from askhouse.operators.joins import union_all
from askhouse.plans.bronze import inventory, run_bronze
from askhouse.plans.catalog import list_tables, run_sql
from askhouse.plans.gold import (
    replace_gold,
    run_gold,
    union_metrics,
    find_stale_rows,
    upsert_gold,
)
from askhouse.plans.incremental import apply_vote_delivery
from askhouse.plans.profiles import (
    BADGES,
    FULL,
    LIGHT,
    POST_COUNTS,
    TOP_SINGLE_TAGS,
    VOTE_STATS,
    Profile,
)
from askhouse.plans.refresh import refresh
from askhouse.plans.report import RowCount, row_counts_to_df
from askhouse.plans.silver import load_deliveries, run_silver, upsert_silver
from askhouse.plans.tombstones import POST_REFERENCES
from askhouse.sources.exports import Exports
from askhouse.storage.layer import Lake

# Most replays load everything exported before FIRST_LOAD at that time, and the rest at LAST_LOAD.
FIRST_LOAD = datetime(2021, 1, 1)
LAST_LOAD = datetime(2022, 4, 1)

# Initial load times that fall within each profile's post_years range.
FULL_FIRST_LOAD = datetime(2020, 10, 1)
LIGHT_FIRST_LOAD = datetime(2021, 10, 1)

# Join users after the top-N filter so that a prolific author cannot skew the join.
TOP_QUESTIONS_SQL = """
WITH scored AS (
    SELECT p.year, p.id, p.title, p.owner_user_id,
           coalesce(v.upvotes - v.downvotes, 0) AS net_votes
    FROM {silver}.posts p LEFT JOIN {gold}.vote_stats_per_post v ON v.post_id = p.id
    WHERE p.post_type_id = 1),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY year ORDER BY net_votes DESC, id) AS place
    FROM scored)
SELECT q.year, q.place, q.id AS question_id, q.title, u.display_name AS author, q.net_votes
FROM placed q LEFT JOIN {silver}.users u ON u.id = q.owner_user_id
WHERE q.place <= 100
"""


def _build_archive_profile(exports: Exports, tables: Sequence[str]) -> Profile:
    """Build a profile that loads these tables into bronze and silver for all archived years."""
    yearly_tables = [table for table in tables if table in YEARLY_TABLES]
    years = exports.years(*yearly_tables) if yearly_tables else []
    return replace(
        FULL, landed=tuple(tables), curated=tuple(tables), years=years or FULL.years
    )


def _load_once(
    exports: Exports, profile: Profile, tables: Sequence[str]
) -> tuple[Lake, list[RowCount]]:
    """Load these silver tables directly from the archive, then build the profile's gold tables."""
    lake = Lake.at(exports.spark)
    counts = load_deliveries(
        lake.silver, {table: exports.delivery(table) for table in tables}
    )
    return lake, counts + run_gold(lake.silver, lake.gold, profile)


def bronze_load_full(spark: SparkSession, location: str) -> DataFrame:
    """Ingest the full profile's eleven datasets twice and return the bronze inventory."""
    lake = Lake.at(spark)
    for _ in range(2):
        run_bronze(Exports(spark, location), lake.bronze, FULL)
    return inventory(spark, lake.bronze).drop("id_column")


def silver_load_full(spark: SparkSession, location: str) -> DataFrame:
    """Load silver in two batches; count total, initial-load and updated rows per table and year."""
    exports = Exports(spark, location)
    lake = Lake.at(spark)
    profile = _build_archive_profile(exports, TABLES)
    loads = {
        FIRST_LOAD: exports.before(FIRST_LOAD),
        LAST_LOAD: exports.since(FIRST_LOAD),
    }
    for load_time, source in loads.items():
        run_bronze(source, lake.bronze, profile)
        run_silver(lake.bronze, lake.silver, profile, load_time)

    from_first_load = F.col(LOAD_DATE) == timestamp_literal(FIRST_LOAD)
    is_updated = from_first_load & (
        F.col("exported_at") >= timestamp_literal(FIRST_LOAD)
    )
    silver_df = union_all(
        table.read().select(
            F.lit(table.name).alias("table_name"),
            "year" if table.name in YEARLY_TABLES else F.lit("all").alias("year"),
            "exported_at",
            LOAD_DATE,
        )
        for table in lake.silver.tables()
    )
    return silver_df.groupBy("table_name", "year").agg(
        F.count("*").alias("num_rows"),
        F.count_if(from_first_load).alias("first_run_rows"),
        F.count_if(is_updated).alias("updated_rows"),
    )


def gold_load_full(spark: SparkSession, location: str) -> DataFrame:
    """Load silver, build the full profile's five gold tables, and return their union."""
    lake, _ = _load_once(Exports(spark, location), FULL, FULL.gold_inputs())
    return union_metrics(
        {table.name: table.read() for table in lake.gold.tables()}, FULL
    )


def gold_load_light(spark: SparkSession, location: str) -> DataFrame:
    """Load silver, build the light profile's four gold tables, and return their union."""
    lake, _ = _load_once(Exports(spark, location), LIGHT, LIGHT.gold_inputs())
    return union_metrics(
        {table.name: table.read() for table in lake.gold.tables()}, LIGHT
    )


def gold_stale_rows(spark: SparkSession, location: str) -> DataFrame:
    """Return gold rows from an early light-profile load that a full reload would leave stale."""
    exports = Exports(spark, location)
    tables = LIGHT.gold_inputs()
    lake, _ = _load_once(exports.before(LIGHT_FIRST_LOAD), LIGHT, tables)
    later = exports.since(LIGHT_FIRST_LOAD)
    load_deliveries(lake.silver, {table: later.delivery(table) for table in tables})
    return union_metrics(find_stale_rows(lake.silver, lake.gold, LIGHT), LIGHT)


def refresh_full(spark: SparkSession, location: str) -> DataFrame:
    """Run an initial load and an update of the full profile; return ``user_engagement``."""
    exports = Exports(spark, location)
    lake = Lake.at(spark)
    refresh(exports.before(FULL_FIRST_LOAD), lake, FULL, FULL_FIRST_LOAD)
    refresh(exports, lake, FULL, LAST_LOAD)
    return lake.gold.table("user_engagement").read()


def silver_posts_upsert(spark: SparkSession, location: str) -> DataFrame:
    """Return silver posts after an initial load and an upsert that can move ids between years."""
    exports = Exports(spark, location)
    posts = Lake.at(spark).silver.table("posts")
    upsert_silver(posts, exports.before(FIRST_LOAD).delivery("posts"), FIRST_LOAD)
    upsert_silver(posts, exports.since(FIRST_LOAD).delivery("posts"), LAST_LOAD)
    return posts.read()


def silver_votes_replay(spark: SparkSession, location: str) -> DataFrame:
    """Return silver votes after an initial load, a full reload, and the same reload a day later."""
    exports = Exports(spark, location)
    votes = Lake.at(spark).silver.table("votes")
    upsert_silver(votes, exports.before(FIRST_LOAD).delivery("votes"), FIRST_LOAD)
    all_votes_df = exports.delivery("votes")
    for load_time in (LAST_LOAD, LAST_LOAD + timedelta(days=1)):
        upsert_silver(votes, all_votes_df, load_time)
    return votes.read()


def silver_nightly_upsert(spark: SparkSession, location: str) -> DataFrame:
    """Return silver votes after upserting the latest nightly export on top of all earlier ones."""
    exports = Exports(spark, location)
    votes = Lake.at(spark).silver.table("votes")
    last_export = exports.rows("votes").agg(F.max("exported_at")).first()[0]
    cutoff = datetime.combine(last_export or LAST_LOAD, time.min)
    upsert_silver(
        votes, exports.before(cutoff).delivery("votes"), LAST_LOAD - timedelta(days=1)
    )
    upsert_silver(votes, exports.since(cutoff).delivery("votes"), LAST_LOAD)
    return votes.read()


def silver_comments_year_backfill(
    spark: SparkSession, location: str, years: Sequence[int] = (2020,)
) -> DataFrame:
    """Return silver comments after an initial load and a backfill of only the given years."""
    exports = Exports(spark, location)
    lake = Lake.at(spark)
    comments = lake.silver.table("comments")
    upsert_silver(comments, exports.before(FIRST_LOAD).delivery("comments"), FIRST_LOAD)
    profile = replace(
        FULL, landed=("comments",), curated=("comments",), years=tuple(years)
    )
    run_bronze(exports, lake.bronze, profile)
    run_silver(lake.bronze, lake.silver, profile, LAST_LOAD, years)
    return comments.read()


def silver_posthistory_create(spark: SparkSession, location: str) -> DataFrame:
    """Create silver post history from its year folders, using the current time as the load time."""
    exports = Exports(spark, location)
    lake = Lake.at(spark)
    profile = _build_archive_profile(exports, ["posthistory"])
    run_bronze(exports, lake.bronze, profile)
    run_silver(lake.bronze, lake.silver, profile)
    return lake.silver.table("posthistory").read()


def silver_users_upsert(spark: SparkSession, location: str) -> DataFrame:
    """Return silver users after an initial load and an incremental batch that is loaded twice."""
    exports = Exports(spark, location)
    lake = Lake.at(spark)
    profile = _build_archive_profile(exports, ["users"])
    run_bronze(exports.before(FIRST_LOAD), lake.bronze, profile)
    run_silver(lake.bronze, lake.silver, profile, FIRST_LOAD)
    run_bronze(exports.since(FIRST_LOAD), lake.bronze, profile)
    for _ in range(2):
        run_silver(lake.bronze, lake.silver, profile, LAST_LOAD)
    return lake.silver.table("users").read()


def gold_upsert_composite_key(spark: SparkSession, location: str) -> DataFrame:
    """Load early vote counts by post and type, null keys included, then upsert from all exports."""
    exports = Exports(spark, location)
    table = Lake.at(spark).gold.table("votes_by_type")
    keys = ["post_id", "vote_type_id"]
    for load_time, source in {
        FIRST_LOAD: exports.before(FIRST_LOAD),
        LAST_LOAD: exports,
    }.items():
        upsert_gold(
            table, count_by(source.latest("votes"), keys, "num_votes"), keys, load_time
        )
    return table.read()


def gold_replace_top_tags(spark: SparkSession, location: str) -> DataFrame:
    """Write the top tags, overwrite them from all exports, and compare the two table versions."""
    exports = Exports(spark, location)
    metric = TOP_SINGLE_TAGS
    table = Lake.at(spark).gold.table(metric.table)
    for source in (exports.before(LIGHT_FIRST_LOAD), exports):
        posts = LIGHT.counted_rows("posts", source.latest("posts"))
        replace_gold(table, metric.compute({"posts": posts}), metric.keys)
    old_df = table.read(version=1)
    new_df = table.read(version=2)
    changes = compare_values(old_df, new_df, ["tag"], "num_questions")
    return changes.toDF("tag", "old_count", "new_count", "change")


def gold_incremental_vote_stats(spark: SparkSession, location: str) -> DataFrame:
    """Update vote counts incrementally from one batch and flag the affected posts."""
    exports = Exports(spark, location)
    lake = Lake.at(spark)
    votes = lake.silver.table("votes")
    stats = lake.gold.table(VOTE_STATS.table)
    earlier = exports.before(LIGHT_FIRST_LOAD)
    later = exports.since(LIGHT_FIRST_LOAD)
    apply_vote_delivery(votes, stats, earlier.delivery("votes"), LIGHT_FIRST_LOAD)
    affected = apply_vote_delivery(votes, stats, later.delivery("votes"), LAST_LOAD)
    flagged_df = stats.read().join(
        affected.withColumn("affected", F.lit(True)), "post_id", "left"
    )
    return flagged_df.fillna({"affected": False}).drop(LOAD_DATE)


def load_report(spark: SparkSession, location: str) -> DataFrame:
    """Return the row counts reported by the full profile's silver and gold loads over all years."""
    _, counts = _load_once(
        Exports(spark, location), replace(FULL, count_inputs=True), TABLES
    )
    return row_counts_to_df(spark, counts)


def layer_catalog(spark: SparkSession, location: str) -> DataFrame:
    """Load all silver tables and two gold tables, then list them directly from storage."""
    profile = replace(FULL, metrics=(VOTE_STATS, BADGES))
    lake, _ = _load_once(Exports(spark, location), profile, TABLES)
    return list_tables(lake)


def layer_sql_top_questions(spark: SparkSession, location: str) -> DataFrame:
    """Query silver and gold with SQL for each year's top 100 questions by net votes."""
    profile = replace(FULL, metrics=(VOTE_STATS,))
    lake, _ = _load_once(Exports(spark, location), profile, ["posts", "votes", "users"])
    return run_sql(
        lake, TOP_QUESTIONS_SQL.format(silver=lake.silver.name, gold=lake.gold.name)
    )
