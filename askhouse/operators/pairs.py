"""Item co-occurrence counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from askhouse.operators.joins import salted_join
from askhouse.storage.scratch import materialize_and_measure

# Baskets up to this size are exploded without repartitioning, into at most 45 rows each.
_SMALL_BASKET_SIZE = 10


class Baskets:
    """Item baskets from the array column ``items``. Arrays must not contain duplicates or nulls.

    Identical baskets are grouped and materialized once, with their ``count``.
    """

    def __init__(self, df: DataFrame, items: str):
        size = F.size("items")
        basket_counts = (
            df.groupBy(F.sort_array(items).alias("items")).count().filter(size > 0)
        )
        stats = F.array(F.sum("count"), F.max(size))
        self._rows, (total, max_size) = materialize_and_measure(basket_counts, stats)
        self._longest = max_size or 0
        # Number of non-empty baskets.
        self.total = total or 0

    def item_counts(self) -> DataFrame:
        """Return the ``count`` of baskets containing each ``item``."""
        items = self._rows.select(F.explode("items").alias("item"), "count")
        return items.groupBy("item").agg(F.sum("count").alias("count"))

    def frequent_pairs(self, min_count: int) -> DataFrame:
        """Return the exact set of pairs ``item_a < item_b`` with ``count >= min_count``.

        Large baskets are first pruned of items too infrequent to be in any such pair, then
        exploded per item and repartitioned to distribute pair generation across tasks.
        """
        is_small = F.size("items") <= _SMALL_BASKET_SIZE
        exploded = _explode_with_suffixes(self._rows.filter(is_small))
        if self._longest > _SMALL_BASKET_SIZE:
            pruned = self._without_rare_items(self._rows.filter(~is_small), min_count)
            exploded = exploded.unionByName(
                _explode_with_suffixes(pruned).repartition("item_a", "partners")
            )
        pairs = exploded.select(
            "item_a", F.explode("partners").alias("item_b"), "count"
        )
        counts = pairs.groupBy("item_a", "item_b").agg(F.sum("count").alias("count"))
        return counts.filter(F.col("count") >= min_count)

    def _without_rare_items(self, baskets: DataFrame, min_count: int) -> DataFrame:
        frequent_items = (
            self.item_counts().filter(F.col("count") >= min_count).select("item")
        )
        keyed_baskets = baskets.withColumn("basket", F.sha2(F.to_json("items"), 256))
        items = keyed_baskets.select(
            "basket", "count", F.explode("items").alias("item")
        )
        grouped = salted_join(items, frequent_items, "item", row_id="basket").groupBy(
            "basket", "count"
        )
        return grouped.agg(F.sort_array(F.collect_list("item")).alias("items"))


def _explode_with_suffixes(baskets: DataFrame) -> DataFrame:
    """Explode sorted baskets to one row per item, with the subsequent items as ``partners``."""
    exploded = baskets.select("*", F.posexplode("items").alias("index", "item_a"))
    suffix = F.slice("items", F.col("index") + 2, F.size("items"))
    return exploded.select("item_a", suffix.alias("partners"), "count")
