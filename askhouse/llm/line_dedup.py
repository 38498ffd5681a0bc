"""Remove boilerplate lines repeated across a site's pages, such as menus, notices and signatures."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from askhouse.functions.names import as_column
from askhouse.operators.joins import salted_join
from askhouse.storage.scratch import materialize, release


def remove_boilerplate_lines(
    docs: DataFrame,
    host: Column | str = "source",
    max_ratio: float = 0.01,
    min_pages: int = 5,
    count_as: str | None = None,
) -> DataFrame:
    """Return every row of ``docs`` with its host's boilerplate lines removed from ``text``.

    A line is boilerplate if it appears on more than ``max_ratio`` of a host's pages and on at
    least ``min_pages`` of them. The minimum avoids false positives on small hosts. Lines are split
    on line feeds and trimmed for comparison. If set, ``count_as`` names an output column for the
    number of removed lines. All other columns pass through, regardless of their names.

    Every row counts as a page, including duplicates and rows with a null ``doc_id``. A line is
    counted at most once per page. Null hosts are grouped as one host. Blank lines are always kept,
    null text stays null, and text containing only boilerplate becomes empty.
    """
    pages = docs.select(
        F.struct("*").alias("row"),
        "doc_id",
        F.xxhash64(as_column(host).cast("string")).alias("host"),
    )
    lines = F.split("row.text", "\n")
    line_hashes = F.transform(lines, _hash)
    hashed_pages = materialize(pages.select("host", line_hashes.alias("hashes")))
    boilerplate = materialize(
        _find_boilerplate_hashes(hashed_pages, max_ratio, min_pages)
    )
    release(hashed_pages)

    def null_if_boilerplate(line: Column, line_hash: Column) -> Column:
        return F.when(~_sorted_contains(F.col("boilerplate"), line_hash), line)

    content_lines = F.array_compact(F.zip_with(lines, line_hashes, null_if_boilerplate))
    cleaned = salted_join(pages, boilerplate, "host", "doc_id", "left").select(
        "row", content_lines.alias("kept")
    )
    row = F.col("row").withField("text", F.array_join("kept", "\n"))
    if count_as:
        num_removed = F.coalesce(F.array_size(lines) - F.array_size("kept"), F.lit(0))
        row = row.withField(count_as, num_removed.cast("long"))
    return cleaned.select(row.alias("row")).select("row.*")


def _hash(line: Column) -> Column:
    """Return the hash of the trimmed line, or null if the line is blank."""
    trimmed = F.btrim(line, F.lit(" \t\r"))
    return F.when(trimmed != "", F.xxhash64(trimmed))


def _find_boilerplate_hashes(
    pages: DataFrame, max_ratio: float, min_pages: int
) -> DataFrame:
    """Return a sorted array of ``boilerplate`` line hashes for each ``host``.

    Regardless of host size, the array is bounded by the mean lines per page over ``max_ratio``.
    """
    frequent_lines = (
        pages.select(
            "host", F.explode(F.array_distinct(F.array_compact("hashes"))).alias("hash")
        )
        .groupBy("host", "hash")
        .count()
        .filter(F.col("count") >= min_pages)
    )
    page_counts = materialize(pages.groupBy("host").agg(F.count("*").alias("total")))
    return (
        salted_join(frequent_lines, page_counts, "host", "hash")
        .filter(F.col("count") / F.col("total") > max_ratio)
        .groupBy("host")
        .agg(F.sort_array(F.collect_list("hash")).alias("boilerplate"))
    )


def _sorted_contains(sorted_array: Column, value: Column) -> Column:
    """Check whether a sorted array contains ``value``. Never returns null.

    Uses binary search because a linear scan per line would be quadratic on long pages.
    """

    def search_step(low: Column, bit: Column) -> Column:
        probe = low + F.pow(2, bit).cast("int")
        return F.when(F.get(sorted_array, probe) <= value, probe).otherwise(low)

    bits = F.sequence(F.floor(F.log2(F.array_size(sorted_array))), F.lit(0))
    return F.coalesce(
        F.get(sorted_array, F.aggregate(bits, F.lit(0), search_step)) == value,
        F.lit(False),
    )
