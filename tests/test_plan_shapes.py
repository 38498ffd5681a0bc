"""Test that physical plans retain the optimizations needed to scale to large inputs."""

import re
from functools import partial

import pytest

from askhouse.analytics.queries import linked_hosts
from askhouse.metrics import activity, inputs, tags
from askhouse.operators.dedup import deduplicate
from askhouse.operators.upsert import UpsertSpec, upsert_rows
from askhouse.plans.profiles import FULL, MEMBER_ENGAGEMENT
from askhouse.plans.silver import load_deliveries
from askhouse.sources.exports import Exports
from askhouse.storage.layer import Lake
from tests.support import explain_plan


@pytest.fixture(scope="module")
def silver(spark, odd_site):
    layer = Lake.at(spark).silver
    exports = Exports(spark, odd_site)
    load_deliveries(
        layer, {name: exports.delivery(name) for name in FULL.gold_inputs()}
    )
    return {table.name: table.read() for table in layer.tables()}


def get_shuffle_columns(df):
    """Return the input columns of each shuffle in the physical plan."""
    return re.findall(
        r"^\(\d+\) Exchange\nInput.*?: (.*)", explain_plan(df), re.MULTILINE
    )


def test_post_counts_prune_partitions_and_columns(silver):
    plan = explain_plan(
        activity.post_counts_by_user(
            inputs.filter_posts_in_scope(silver["posts"], 2020)
        )
    )
    assert re.search(r"PartitionFilters: .*year.*2020", plan)
    assert re.search(r"PushedFilters: .*IsNotNull\(score\)", plan)
    assert "ReadSchema: struct<post_type_id:int,score:int,owner_user_id:bigint>" in plan


def test_engagement_uses_one_shuffle_and_no_join(silver):
    metric_inputs = {name: FULL.counted_rows(name, df) for name, df in silver.items()}
    metric_df = MEMBER_ENGAGEMENT.compute(metric_inputs)
    assert len(get_shuffle_columns(metric_df)) == 1
    assert "Join" not in explain_plan(metric_df)


def test_top_tags_avoid_a_global_sort(silver):
    plan = explain_plan(tags.top_tags(silver["posts"]))
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan


def test_upsert_shuffles_each_side_once_with_map_side_deduplication(
    spark, silver, odd_site
):
    get_latest_records = partial(deduplicate, newest_by="exported_at")
    batch_df = Exports(spark, odd_site).delivery("posts")
    merged_df = upsert_rows(
        silver["posts"], batch_df, UpsertSpec(["id"], one_per_key=get_latest_records)
    )
    assert len(get_shuffle_columns(merged_df)) == 2
    assert re.search(r"row_number\(\), 1, Partial", explain_plan(merged_df))


def test_linked_hosts_does_not_shuffle_body_column(spark, odd_site):
    shuffle_columns = get_shuffle_columns(linked_hosts(spark, odd_site))
    assert shuffle_columns
    assert "body" not in "".join(shuffle_columns)
