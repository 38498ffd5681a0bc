"""Readers that return the latest snapshot of the site's tables for reporting."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from askhouse.concurrency import run_concurrently
from askhouse.sources.exports import Exports, get_latest_records, with_string_year
from askhouse.storage.scratch import materialize
from askhouse.storage.table import Table

_TEXT_COLUMNS = (
    "title",
    "tags",
    "body",
    "text",
    "content_license",
    "user_display_name",
    "revision_guid",
    "edit_comment",
)


def read_records(
    spark: SparkSession,
    location: str,
    table: str,
    derive: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame:
    """Read the latest record for each id from a silver layer or an export archive.

    Silver is already deduplicated, so it is the cheaper input for repeated reports. ``derive``
    may add or drop columns. It runs before deduplication, so large text columns that are only
    needed to derive smaller values are never shuffled.
    """
    silver_table = Table(spark, f"{location}/{table}")
    if silver_table.exists():
        return derive(silver_table.read())
    return with_string_year(
        get_latest_records(derive(Exports(spark, location).rows(table)))
    )


def without_text(rows: DataFrame) -> DataFrame:
    """Drop the text columns of posts, comments and history to speed up deduplication."""
    return rows.drop(*_TEXT_COLUMNS)


def read_for_reuse(
    spark: SparkSession, location: str, table: str, *columns: str
) -> DataFrame:
    """Read ``id`` and ``columns`` of the latest records, for reports that scan them repeatedly.

    Exports are deduplicated once and materialized in scratch space to avoid recomputation.
    """
    silver_table = Table(spark, f"{location}/{table}")
    if silver_table.exists():
        return silver_table.read().select("id", *columns)
    raw_df = Exports(spark, location).rows(table).select("id", *columns, "exported_at")
    return materialize(get_latest_records(raw_df).drop("exported_at"))


def read_tables(
    spark: SparkSession, location: str, *tables: str, text: bool = False
) -> dict[str, DataFrame]:
    """Return the latest records by table name. Applies :func:`without_text` unless ``text``."""
    read_fn = read_records if text else partial(read_records, derive=without_text)
    read_jobs = (partial(read_fn, spark, location, table) for table in tables)
    return dict(zip(tables, run_concurrently(spark, read_jobs)))
