"""Streaming file source for table exports."""

from pyspark.sql import DataFrame, SparkSession

from askhouse.model import YEARLY_TABLES

# Table-specific columns. All tables have id first and exported_at last; yearly ones add file_year.
_TABLE_SCHEMAS = {
    "posts": (
        "post_type_id int, parent_id bigint, accepted_answer_id bigint,"
        " creation_date timestamp_ntz, score int, view_count int, owner_user_id bigint,"
        " last_editor_user_id bigint, last_edit_date timestamp_ntz, closed_date timestamp_ntz,"
        " title string, tags string, body string, content_license string"
    ),
    "votes": (
        "post_id bigint, vote_type_id int, creation_date timestamp_ntz, user_id bigint,"
        " bounty_amount int"
    ),
    "comments": (
        "post_id bigint, score int, text string, creation_date timestamp_ntz, user_id bigint,"
        " user_display_name string"
    ),
    "posthistory": (
        "post_history_type_id int, post_id bigint, revision_guid string,"
        " creation_date timestamp_ntz, user_id bigint, text string, edit_comment string,"
        " content_license string"
    ),
    "users": (
        "reputation binary, creation_date timestamp_ntz, display_name string,"
        " last_access_date timestamp_ntz, about_me string, website_url string, location string,"
        " profile_views int"
    ),
    "badges": (
        "user_id bigint, name string, award_date timestamp_ntz, badge_class int, tag_based boolean"
    ),
    "postlinks": (
        "creation_date timestamp_ntz, post_id bigint, related_post_id bigint, link_type_id int"
    ),
}


def export_schema(table_name: str) -> str:
    year_ddl = "file_year int, " if table_name in YEARLY_TABLES else ""
    return (
        f"id bigint, {_TABLE_SCHEMAS[table_name]}, {year_ddl}exported_at timestamp_ntz"
    )


def read_arrivals(
    spark: SparkSession,
    source_dir: str,
    table_name: str,
    max_batch_bytes: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that arrive in ``source_dir`` or its subfolders.

    Set ``max_batch_bytes`` to split a backlog across multiple micro-batches.
    """
    reader = spark.readStream.schema(export_schema(table_name)).option(
        "recursiveFileLookup", True
    )
    if max_batch_bytes:
        reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
    return reader.parquet(source_dir)
