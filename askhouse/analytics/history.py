"""Post history reports. Each post's events are ordered by creation date, then by id."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from askhouse import model
from askhouse.functions.dates import timestamp_literal
from askhouse.functions.text import tag_set
from askhouse.operators.aggregates import count_by
from askhouse.operators.timeline import Timeline, following, previous, sum_before
from askhouse.storage.scratch import materialize

_EVENT_ORDER = ["creation_date", "id"]

# The event types that set each field of a post.
_FIELD_EVENTS = {
    "title": (model.FIRST_TITLE, model.EDITED_TITLE),
    "body": (model.FIRST_BODY, model.EDITED_BODY),
    "tags": (model.FIRST_TAGS, model.EDITED_TAGS),
}


def _filter_events(posthistory: DataFrame, *type_ids: int) -> DataFrame:
    """Return events of the given types with a non-null ``post_id``, with the type as ``kind``."""
    events = posthistory.withColumnRenamed("post_history_type_id", "kind")
    return events.filter(F.col("kind").isin(*type_ids) & F.isnotnull("post_id"))


def summarize_edits(posthistory: DataFrame, posts: DataFrame) -> DataFrame:
    """Return edit, revision and editor counts and the first edit time for each edited post.

    ``edits_by_others`` is null where the post or its owner is unknown.
    """
    edits = _filter_events(
        posthistory, model.EDITED_TITLE, model.EDITED_BODY, model.EDITED_TAGS
    )
    edits = materialize(
        edits.select("post_id", "revision_guid", "user_id", "creation_date")
    )
    totals = edits.groupBy("post_id").agg(
        F.count("*").alias("num_edits"),
        F.count_distinct("revision_guid").alias("num_revisions"),
        F.count_distinct("user_id").alias("num_editors"),
        F.count("user_id").alias("signed"),
        F.min("creation_date").alias("first_edit"),
    )
    # Count the owner's edits rather than other users' so that both joins stay one-to-one.
    owners = posts.select(
        F.col("id").alias("post_id"), F.col("owner_user_id").alias("user_id")
    )
    join_keys = ["post_id", "user_id"]
    owner_edits = (
        owners.dropna()
        .join(count_by(edits, join_keys, "own"), join_keys, "left")
        .fillna({"own": 0})
    )
    return totals.join(owner_edits, "post_id", "left").select(
        "post_id",
        "num_edits",
        "num_revisions",
        "num_editors",
        (F.col("signed") - F.col("own")).alias("edits_by_others"),
        "first_edit",
    )


def get_content_as_of(posthistory: DataFrame, cutoff: datetime) -> DataFrame:
    """Return each post's title, body and tags as of ``cutoff`` (exclusive)."""
    events = _filter_events(
        posthistory,
        *(type_id for type_ids in _FIELD_EVENTS.values() for type_id in type_ids)
    )
    version = F.struct(*_EVENT_ORDER, "text")
    latest_fields = (
        F.max(F.when(F.col("kind").isin(*type_ids), version))["text"].alias(name)
        for name, type_ids in _FIELD_EVENTS.items()
    )
    return (
        events.filter(F.col("creation_date") < timestamp_literal(cutoff))
        .groupBy("post_id")
        .agg(*latest_fields, F.max("creation_date").alias("last_change"))
    )


def count_tag_edits(posthistory: DataFrame) -> DataFrame:
    """Count the edits that added or removed each tag, and the distinct posts affected."""
    versions = _filter_events(posthistory, *_FIELD_EVENTS["tags"])
    versions = versions.select("post_id", *_EVENT_ORDER, "text").dropna()
    changes = Timeline.of(versions, "post_id", _EVENT_ORDER).annotate(
        versions, before=previous(F.col("text"))
    )
    changes = changes.filter(F.col("before") != F.col("text")).select(
        "post_id", tag_set("before").alias("old"), tag_set("text").alias("new")
    )
    changed_tags = F.concat(F.array_except("new", "old"), F.array_except("old", "new"))
    is_added = F.array_contains("new", F.col("tag"))
    return (
        changes.withColumn("tag", F.explode(changed_tags))
        .groupBy("tag")
        .agg(
            F.count_if(is_added).alias("times_added"),
            F.count_if(~is_added).alias("times_removed"),
            F.count_distinct("post_id").alias("num_posts"),
        )
    )


def find_closed_periods(posthistory: DataFrame) -> DataFrame:
    """Return the numbered periods during which each post was closed; the last may be open-ended.

    The latest event determines a post's state, so consecutive events of the same type are
    deduplicated. The remaining state transitions alternate between close and reopen.
    """
    events = _filter_events(posthistory, model.CLOSED, model.REOPENED).dropna(
        subset="creation_date"
    )
    events = events.select("post_id", *_EVENT_ORDER, "kind", "user_id")
    timeline = Timeline.of(events, "post_id", _EVENT_ORDER)
    transitions = timeline.annotate(events, before=previous(F.col("kind")))
    transitions = transitions.filter(
        F.col("kind") != F.coalesce("before", F.lit(model.REOPENED))
    )
    is_close_event = F.col("kind") == model.CLOSED
    transitions = timeline.annotate(
        transitions,
        earlier_closes=sum_before(is_close_event.cast("int")),
        reopened_at=following(F.col("creation_date")),
    )
    return transitions.filter(is_close_event).select(
        "post_id",
        (F.col("earlier_closes") + 1).cast("int").alias("period_no"),
        F.col("creation_date").alias("closed_at"),
        F.col("user_id").alias("closed_by"),
        "reopened_at",
    )
