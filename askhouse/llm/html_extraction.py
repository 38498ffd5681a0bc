"""Main-text extraction by per-host template inference (Arasu and Garcia-Molina, 2003).

A token identifies an element or text block together with its DOM path. Tokens that a template
emits together occur equally often in every page, so they share an occurrence vector and form an
equivalence class. The large, frequent and consistently ordered classes are nested to build the
template, and the remaining variable regions are its slots.

Each occurrence vector is stored as a hash to which pages contribute independently. This allows
map-side aggregation for hosts of any size, and only a host's frequent tokens go to a single task.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from askhouse.functions.names import as_column
from askhouse.llm.batches import text_or_empty
from askhouse.llm.html_pages import parse_page
from askhouse.llm.html_templates import (
    Role,
    Template,
    extract_article_text,
    extract_roles,
)
from askhouse.operators.joins import salted_join
from askhouse.storage.scratch import materialize, release

# The Role fields that can be computed from a single page.
_ROLE_TYPE = pa.struct(
    {name: pa.string() if name == "tag" else pa.int64() for name in Role._fields[:6]}
)


def extract_host(url: Column | str) -> Column:
    """Return a URL's lowercase host without user info, port or leading ``www.``; null if absent."""
    pattern = r"^\s*(?:[a-z][a-z0-9+.-]*://|//)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:\s]*)"
    return F.nullif(F.regexp_extract(F.lower(as_column(url)), pattern, 1), F.lit(""))


def extract_main_text(
    pages: DataFrame, min_pages: int = 5, min_support: float = 0.5
) -> DataFrame:
    """Return ``page_id``, ``url`` and the article ``text`` extracted from each row's ``html``.

    Text blocks are decoded, trimmed and joined by single spaces. Scripts, styles and elements
    marked up as boilerplate (menus, footers, ads, comments) are excluded. A token is frequent if
    it appears in at least ``min_pages`` pages and a ``min_support`` fraction of its host's pages.
    Pages from smaller hosts, or without a host, fall back to single-page extraction.

    Null or empty HTML yields empty text. Duplicate rows get the same text, and null ids are
    preserved. Other columns are ignored.
    """
    pages = pages.select(
        "page_id", "url", text_or_empty("html"), extract_host("url").alias("host")
    )
    templates = infer_templates(pages, min_pages, min_support)

    @F.arrow_udf("string")
    def extract(htmls: pa.Array, slots: pa.Array, fixed_tokens: pa.Array) -> pa.Array:
        texts = (
            extract_article_text(
                parse_page(html.as_py()),
                None if slot is None else Template(slot, tokens),
            )
            for html, slot, tokens in zip(
                htmls, slots.to_pylist(), fixed_tokens.to_pylist()
            )
        )
        return pa.array(texts, pa.string(), size=len(htmls))

    with_templates = salted_join(pages, templates, "host", "page_id", "left")
    return with_templates.select(
        "page_id", "url", extract("html", "slot", "fixed").alias("text")
    )


def infer_templates(pages: DataFrame, min_pages: int, min_support: float) -> DataFrame:
    """Infer the article ``slot`` token and ``fixed`` text tokens per ``host`` with enough pages."""

    @F.arrow_udf(from_arrow_type(pa.list_(_ROLE_TYPE)))
    def tokenize(htmls: pa.Array) -> pa.Array:
        parsed = (parse_page(html.as_py()) for html in htmls)
        roles = (
            [role[: len(_ROLE_TYPE)] for role in extract_roles(page)] for page in parsed
        )
        return pa.array(roles, pa.list_(_ROLE_TYPE), size=len(htmls))

    tokenized = materialize(
        pages.where(F.isnotnull("host")).select(
            "host",
            F.xxhash64("page_id", "html").alias("page"),
            tokenize("html").alias("roles"),
        )
    )
    page_tokens = tokenized.select("host", "page", F.inline("roles"))
    page_counts = tokenized.groupBy("host").agg(F.count("*").alias("host_pages"))
    classes = materialize(
        _find_frequent_classes(page_tokens, page_counts, min_pages, min_support)
    )
    by_host = classes.join(
        _find_unordered_classes(page_tokens, classes), "class", "left_anti"
    ).groupBy("host")
    templates = materialize(
        by_host.applyInArrow(
            _build_template, "host string, slot long, fixed array<long>"
        )
    )
    release(tokenized, classes)
    return templates


def _find_frequent_classes(
    page_tokens: DataFrame, page_counts: DataFrame, min_pages: int, min_support: float
) -> DataFrame:
    """Return frequent tokens with their equivalence ``class``, excluding text-only classes."""
    # Use a sum rather than XOR so that duplicate pages do not cancel out.
    vector_hash = F.sum(F.xxhash64("page", "occurrences").cast("decimal(20)"))
    tokens = (
        page_tokens.groupBy("host", "token", "parent", "tag")
        .agg(
            F.xxhash64("host", vector_hash).alias("class"),
            F.count("*").alias("pages"),
            F.min("position").alias("position"),
            F.sum("occurrences").alias("occurrences"),
            F.sum("prose").alias("prose"),
        )
        .where(F.col("pages") >= min_pages)
    )
    class_window = Window.partitionBy("class")
    return (
        salted_join(tokens, page_counts, "host", "token")
        .where(F.col("pages") >= min_support * F.col("host_pages"))
        .withColumn("class_size", F.count("*").over(class_window))
        .withColumn("tags", F.count("tag").over(class_window))
        .where("tags > 0")
    )


def _find_unordered_classes(page_tokens: DataFrame, classes: DataFrame) -> DataFrame:
    """Return the equivalence classes whose token order varies between pages."""
    join_key = F.xxhash64("host", "token").alias("key")
    members = classes.where("class_size > 1").select(join_key, "class")
    ordered_keys = F.sort_array(F.collect_set(F.struct("position", "key")))["key"]
    return (
        salted_join(
            page_tokens.select(join_key, "page", "position"), members, "key", "page"
        )
        .groupBy("class", "page")
        .agg(F.xxhash64(ordered_keys).alias("order"))
        .groupBy("class")
        .agg((F.min("order") != F.max("order")).alias("varies"))
        .where("varies")
    )


def _build_template(tokens: pa.Table) -> pa.Table:
    template = Template.nest(
        Role(**row) for row in tokens.select(Role._fields).to_pylist()
    )
    fixed_tokens = pa.array([template.fixed], pa.list_(pa.int64()))
    return pa.table(
        {"host": tokens["host"][:1], "slot": [template.slot], "fixed": fixed_tokens}
    )
