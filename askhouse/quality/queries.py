"""Data quality reports for the tables at ``location``.

Reports on raw exports and record versions require the export archive. The others also accept a
silver layer.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from askhouse.metrics.inputs import CHECKED_TABLES
from askhouse.model import TABLES, YEARLY_TABLES
from askhouse.operators.changes import build_change_feed, build_validity_periods
from askhouse.quality import deliveries, integrity
from askhouse.sources.exports import Exports, get_latest_records
from askhouse.sources.records import read_tables


def gold_input_rejects(spark: SparkSession, location: str) -> DataFrame:
    """Return the records that fail gold input validation, with the rejection reason."""
    return integrity.find_rejected_records(
        read_tables(spark, location, *CHECKED_TABLES)
    )


def orphan_reference_audit(spark: SparkSession, location: str) -> DataFrame:
    """Count null and orphaned references to posts and users for each foreign key."""
    return integrity.audit_foreign_keys(read_tables(spark, location, *TABLES))


def score_vote_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    """Return the posts whose score does not match their recorded votes."""
    return integrity.find_score_mismatches(
        **read_tables(spark, location, "posts", "votes")
    )


def posts_column_profile(spark: SparkSession, location: str) -> DataFrame:
    """Profile every column of the raw posts, per source file year."""
    return deliveries.profile_columns(
        Exports(spark, location).rows("posts"), "file_year"
    )


def late_arrival_report(spark: SparkSession, location: str) -> DataFrame:
    """Report late, re-exported and misfiled records to show which years a refresh must reload."""
    exports = Exports(spark, location)
    return deliveries.late_arrivals(
        {table: exports.rows(table) for table in YEARLY_TABLES}
    )


def export_volume_anomalies(spark: SparkSession, location: str) -> DataFrame:
    """Return nightly exports that are missing or far from the trailing median row count."""
    exports = Exports(spark, location)
    return deliveries.detect_volume_anomalies(
        {table: exports.rows(table) for table in TABLES}
    )


def silver_change_feed(
    spark: SparkSession, location: str, since: datetime = datetime(2021, 1, 1)
) -> DataFrame:
    """Return posts inserted or updated by exports from ``since`` on, with the changed columns.

    Re-exports that differ only in ``exported_at`` are ignored.
    """
    exports = Exports(spark, location)
    old_df = get_latest_records(exports.before(since).rows("posts"))
    new_df = get_latest_records(exports.since(since).rows("posts"))
    changes = build_change_feed(old_df, new_df, "id", ignore=["exported_at"])
    return changes.select("id", "change", "changed_columns", "exported_at")


def post_version_history(spark: SparkSession, location: str) -> DataFrame:
    """Return SCD Type 2 validity periods for each post's score, owner and tags."""
    posts = Exports(spark, location).rows("posts")
    return build_validity_periods(
        posts, "id", "exported_at", ["score", "owner_user_id", "tags"]
    )
