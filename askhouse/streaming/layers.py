"""Streaming ingestion of exports into the bronze, silver and gold layers."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from askhouse.plans.incremental import apply_vote_delivery
from askhouse.plans.silver import upsert_silver
from askhouse.sources.exports import with_string_year
from askhouse.storage.table import Table
from askhouse.streaming.repeats import deduplicate_stream
from askhouse.streaming.sinks import Schedule, append_files, for_each_batch


def land_in_bronze(exports: DataFrame, path: str, schedule: Schedule) -> StreamingQuery:
    """Append each record version once across all batches, partitioned by file year if present."""
    year_col = "file_year" if "file_year" in exports.columns else None
    return append_files(
        deduplicate_stream(exports, ["id", "exported_at"]), path, schedule, year_col
    )


def maintain_silver(
    exports: DataFrame, table: Table, schedule: Schedule
) -> StreamingQuery:
    """Upsert the latest row for each id into the silver table, regardless of arrival order."""

    def write_batch(batch_df: DataFrame) -> None:
        upsert_silver(table, with_string_year(batch_df), only_newer=True)

    return for_each_batch(exports, write_batch, schedule)


def maintain_vote_stats(
    votes: DataFrame, silver_votes: Table, stats: Table, schedule: Schedule
) -> StreamingQuery:
    """Update silver votes and per-post counts, handling duplicates and changes of type or post."""

    def write_batch(batch_df: DataFrame) -> None:
        apply_vote_delivery(silver_votes, stats, with_string_year(batch_df))

    return for_each_batch(votes, write_batch, schedule)
