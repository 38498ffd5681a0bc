"""Refresh profiles that define which tables, years and metrics are loaded.

Derive variants with ``dataclasses.replace(FULL, years=...)``.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from askhouse.metrics import activity, inputs, tags
from askhouse.model import LOAD_DATE, TABLES, YEARLY_TABLES, Dataset


@dataclass(frozen=True)
class Metric:
    """A gold table definition: its key columns, transformation and validated silver inputs."""

    table: str
    keys: tuple[str, ...]
    function: Callable[..., DataFrame]
    inputs: tuple[str, ...]

    def compute(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        return self.function(**{name: tables[name] for name in self.inputs})


@dataclass(frozen=True)
class Profile:
    # Tables to ingest into bronze, and the years to ingest for year-partitioned tables.
    landed: tuple[str, ...]
    years: tuple[int, ...]
    # Tables to load into silver. Folders that the bronze job does not ingest are uploaded manually.
    curated: tuple[str, ...]
    # Inclusive year range of the posts included in gold metrics; None means unbounded.
    post_years: tuple[int | None, int | None]
    metrics: tuple[Metric, ...]
    # Audit columns that record when a key was first inserted.
    silver_audit_column: str = LOAD_DATE
    gold_audit_column: str = LOAD_DATE
    # Whether gold also reports how many rows pass validation, which costs a scan of each input.
    count_inputs: bool = False

    def datasets(self, table: str) -> list[Dataset]:
        """Return the datasets to ingest into bronze for this table."""
        years = sorted(set(self.years)) if table in YEARLY_TABLES else [None]
        return [Dataset(table, year) for year in years]

    def gold_inputs(self) -> list[str]:
        """Return the names of the silver tables that the metrics read."""
        return list(
            dict.fromkeys(name for metric in self.metrics for name in metric.inputs)
        )

    def counted_rows(self, table: str, df: DataFrame) -> DataFrame:
        """Filter a silver table to the records included in the metrics."""
        if table == "posts":
            return inputs.filter_posts_in_scope(df, *self.post_years)
        return _INPUT_FILTERS[table](df) if table in _INPUT_FILTERS else df


_INPUT_FILTERS = {
    "votes": inputs.updown_votes,
    "comments": inputs.valid_comments,
    "users": inputs.reputable_users,
    "badges": inputs.valid_badges,
}

POST_COUNTS = Metric(
    "post_counts_by_user", ("id",), activity.post_counts_by_user, ("posts",)
)
VOTE_STATS = Metric(
    "vote_stats_per_post", ("post_id",), activity.vote_stats_per_post, ("votes",)
)
BADGES = Metric(
    "badges_summary", ("user_id", "name"), activity.badges_summary, ("badges",)
)
TRENDS = Metric(
    "trending_topics_by_month",
    ("month", "tag"),
    tags.trending_topics_by_month,
    ("posts",),
)

# The two profiles compute top_tags and user_engagement differently.
TOP_TAG_LISTS = Metric("top_tags", ("tag",), tags.top_tag_combinations, ("posts",))
TOP_SINGLE_TAGS = Metric("top_tags", ("tag",), tags.top_tags, ("posts",))
MEMBER_ENGAGEMENT = Metric(
    "user_engagement", ("id",), activity.user_engagement, inputs.CHECKED_TABLES
)
ACTIVE_ENGAGEMENT = Metric(
    "user_engagement", ("id",), activity.active_user_engagement, ("posts", "votes")
)

FULL = Profile(
    landed=TABLES,
    years=(2019, 2020),
    curated=TABLES,
    post_years=(2020, None),
    metrics=(POST_COUNTS, VOTE_STATS, TOP_TAG_LISTS, MEMBER_ENGAGEMENT, BADGES),
)
LIGHT = Profile(
    landed=("votes",),
    years=(2021,),
    curated=("posts", "votes"),
    post_years=(2021, 2021),
    metrics=(POST_COUNTS, TOP_SINGLE_TAGS, ACTIVE_ENGAGEMENT, TRENDS),
)
PROFILES = {"full": FULL, "light": LIGHT}
