"""Graph reports that read from a silver layer or an export archive at ``location``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askhouse.analytics.views import answers, filter_questions, build_tag_baskets
from askhouse.graph.centrality import hits, page_rank
from askhouse.graph.communities import find_communities
from askhouse.graph.components import connected_components
from askhouse.graph.paths import find_chain_roots, find_nearest_targets
from askhouse.model import DUPLICATE
from askhouse.operators.aggregates import count_by
from askhouse.operators.dedup import first_per_key
from askhouse.operators.joins import salted_join
from askhouse.sources.records import read_records, without_text


def _read_links(spark: SparkSession, location: str) -> DataFrame:
    """Read post links as edges, excluding self-links. The referenced posts may not exist."""
    links = read_records(spark, location, "postlinks").filter(
        "post_id != related_post_id"
    )
    return links.withColumnsRenamed({"post_id": "src", "related_post_id": "dst"})


def _read_duplicate_links(spark: SparkSession, location: str) -> DataFrame:
    return _read_links(spark, location).filter(F.col("link_type_id") == DUPLICATE)


def duplicate_clusters(spark: SparkSession, location: str) -> DataFrame:
    """Cluster posts that are connected by duplicate links, directly or transitively."""
    clusters = connected_components(_read_duplicate_links(spark, location))
    return clusters.toDF("post_id", "cluster_id", "cluster_size")


def duplicate_chain_roots(spark: SparkSession, location: str) -> DataFrame:
    """Resolve each duplicate to its original by following the latest links; null on a cycle."""
    latest_first = [F.desc("creation_date"), F.desc("id")]
    pointers = first_per_key(
        _read_duplicate_links(spark, location), ["src"], latest_first
    )
    roots = find_chain_roots(pointers.select("src", "dst"))
    roots = roots.withColumn("hops", F.col("hops").cast("int"))
    return roots.toDF("post_id", "target_id", "root_id", "hops")


def post_link_rank(spark: SparkSession, location: str) -> DataFrame:
    """Run PageRank over all links to identify the site's most referenced posts."""
    return page_rank(_read_links(spark, location)).toDF(
        "post_id", "in_links", "link_rank"
    )


def link_distance_to_solved(spark: SparkSession, location: str) -> DataFrame:
    """Find the nearest question with an accepted answer reachable through each post's links."""
    posts = read_records(spark, location, "posts", without_text)
    solved = filter_questions(posts).dropna(subset="accepted_answer_id")
    routes = find_nearest_targets(_read_links(spark, location), solved.select("id"))
    return routes.withColumn("hops", F.col("hops").cast("int")).toDF(
        "post_id", "hops", "solved_id"
    )


def user_authority(spark: SparkSession, location: str) -> DataFrame:
    """Score user expertise by running HITS on the asker-to-answerer graph."""
    posts = read_records(spark, location, "posts", without_text).dropna(
        subset="owner_user_id"
    )
    askers = filter_questions(posts).select(
        "question_id", F.col("owner_user_id").alias("src")
    )
    answerers = answers(posts).select(
        "id", "question_id", F.col("owner_user_id").alias("dst")
    )
    edges = salted_join(answerers, askers, "question_id", row_id="id").filter(
        "src != dst"
    )
    return hits(count_by(edges, ["src", "dst"], "weight")).withColumnRenamed(
        "node", "user_id"
    )


def tag_communities(
    spark: SparkSession, location: str, min_shared: int = 3
) -> DataFrame:
    """Detect subject areas as communities of tags sharing at least ``min_shared`` questions."""
    baskets = build_tag_baskets(read_records(spark, location, "posts"))
    edges = baskets.frequent_pairs(min_shared).toDF("src", "dst", "weight")
    return find_communities(edges).withColumnRenamed("node", "tag")
