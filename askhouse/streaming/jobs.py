"""Registry of streaming jobs and the lake tables and paths they use."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql.streaming import StreamingQuery

from askhouse.model import TABLES
from askhouse.sources.folders import streamed_folder
from askhouse.storage.layer import Lake
from askhouse.storage.table import Table
from askhouse.streaming.arrivals import read_arrivals
from askhouse.streaming.comments import maintain_comment_sessions
from askhouse.streaming.layers import (
    land_in_bronze,
    maintain_silver,
    maintain_vote_stats,
)
from askhouse.streaming.questions import maintain_tag_windows, pair_quick_answers
from askhouse.streaming.sinks import Schedule
from askhouse.streaming.votes import label_votes, route_by_lateness


class StreamJob(NamedTuple):
    # The source table whose exports the job reads.
    table: str
    # Called with the input stream, the tables or paths from ``places``, and a schedule.
    start: Callable[..., StreamingQuery]
    places: Callable[[Lake], list[Table | str]]


def _layer_jobs(table_name: str) -> dict[str, StreamJob]:
    return {
        f"bronze-{table_name}": StreamJob(
            table_name,
            land_in_bronze,
            lambda lake: [streamed_folder(lake.bronze, table_name)],
        ),
        f"silver-{table_name}": StreamJob(
            table_name, maintain_silver, lambda lake: [lake.silver.table(table_name)]
        ),
    }


STREAM_JOBS = {
    **{
        name: job
        for table_name in TABLES
        for name, job in _layer_jobs(table_name).items()
    },
    "vote-stats": StreamJob(
        "votes",
        maintain_vote_stats,
        lambda lake: [
            lake.silver.table("votes"),
            lake.gold.table("vote_stats_per_post"),
        ],
    ),
    "vote-routes": StreamJob(
        "votes", route_by_lateness, lambda lake: [f"{lake.bronze}/routed_votes"]
    ),
    "vote-labels": StreamJob(
        "votes",
        label_votes,
        lambda lake: [lake.silver.table("posts"), lake.gold.table("labelled_votes")],
    ),
    "tag-windows": StreamJob(
        "posts", maintain_tag_windows, lambda lake: [lake.gold.table("tag_windows")]
    ),
    "quick-answers": StreamJob(
        "posts", pair_quick_answers, lambda lake: [f"{lake.gold.path}/quick_answers"]
    ),
    "comment-sessions": StreamJob(
        "comments",
        maintain_comment_sessions,
        lambda lake: [lake.gold.table("comment_sessions")],
    ),
}


def start_stream_job(
    name: str,
    landing_dir: str,
    lake: Lake,
    checkpoint: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start the named job on the files that arrive in ``<landing_dir>/<table>``."""
    job = STREAM_JOBS[name]
    stream = read_arrivals(lake.silver.spark, f"{landing_dir}/{job.table}", job.table)
    return job.start(stream, *job.places(lake), Schedule(checkpoint, trigger_interval))
