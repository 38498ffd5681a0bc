"""Column functions that parse tag lists, numbers, hosts, words and years from text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from askhouse.functions.names import as_column


def _extract_matches(text: Column, pattern: str, group: int = 0) -> Column:
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), group)


def split_tags(
    tags: Column | str, min_length: int = 2, start: str = "<", end: str = ">"
) -> Column:
    """Parse a ``<first><second>`` tag list into an array. Null input gives an empty array.

    Splits on ``start``, removes ``end``, trims spaces (but no other whitespace) and drops tags
    shorter than ``min_length`` code points. Order, case and duplicates are preserved.
    """
    if len(start) != 1 or min_length < 1:
        raise ValueError("start must be one character and min_length at least 1")
    # Use a single regex because higher-order array functions do not support codegen.
    delimiter = f"\\x{{{ord(start):x}}}"
    boundary = f"[^{delimiter} ]"
    inner = f"[^{delimiter}]"
    suffix = (
        f"(?:{inner}*{boundary})?"
        if min_length == 1
        else f"{inner}{{{min_length - 2},}}{boundary}"
    )
    text = as_column(tags).cast("string")
    return _extract_matches(
        text if end == start else F.replace(text, F.lit(end)), boundary + suffix
    )


def tag_set(tags: Column | str) -> Column:
    """Parse a tag list into an array of distinct tags."""
    return F.array_distinct(split_tags(tags))


def digits_to_long(value: Column | str) -> Column:
    """Parse the ASCII digits in a string or binary column as a long; null if none or on overflow.

    All other characters are ignored, including signs and decimal points: ``-12.5`` gives 125.
    """
    return F.regexp_replace(as_column(value).cast("string"), "[^0-9]+", "").try_cast(
        "long"
    )


def year_from_path(file_path: Column | str) -> Column:
    """Extract the numeric suffix of the file's parent directory, or an empty string if absent."""
    return F.regexp_extract(file_path, "_([0-9]+)/[^/]*$", 1)


def extract_link_hosts(html: Column | str) -> Column:
    """Extract the host of every absolute http(s) link, preserving case and duplicates."""
    return _extract_matches(as_column(html), '(?i)href="(?=https?://([a-z0-9.-]+))', 1)


def words(text: Column | str) -> Column:
    """Tokenize plain text into lowercase words, preserving order."""
    return _extract_matches(F.lower(text), r"[\p{L}\p{N}][\p{L}\p{M}\p{N}_#+]*")


def strip_markup(html: Column | str) -> Column:
    """Replace HTML tags and character entities with spaces."""
    return F.regexp_replace(html, r"<[^<>]*>|&#?\w+;", " ")


def extract_opening_tags(html: Column | str) -> Column:
    """Extract the prefix of every opening HTML tag, such as ``<code``, in order."""
    return _extract_matches(as_column(html), r"<[A-Za-z]\w*")


def tokenize_question(
    title: Column | str = "title", body: Column | str = "body"
) -> Column:
    """Tokenize a question's title and full body, with the body's markup removed."""
    return words(F.concat_ws(" ", title, strip_markup(body)))
