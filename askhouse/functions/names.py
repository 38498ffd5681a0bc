"""Helpers for quoting and normalizing column names."""

import re
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WORD_BOUNDARY = re.compile(r"(?<=[a-z0-9])(?=[A-Z])|(?<=[A-Z])(?=[A-Z][a-z])|\W+")


def quoted(name: str) -> str:
    """Return the name as a backtick-quoted SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str, qualifier: str | None = None) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col(f"{qualifier}.{quoted(name)}" if qualifier else quoted(name))


def as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def snake_case(name: str) -> str:
    """Convert a name to snake_case, e.g. ``OwnerUserId`` to ``owner_user_id``.

    Acronyms such as ``GUID`` are treated as one word.
    """
    return _WORD_BOUNDARY.sub("_", name.strip()).lower()


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Rename every column to snake_case, raising ``ValueError`` if any names would collide."""
    new_names = [snake_case(name) for name in df.columns]
    name_counts = Counter(new_names)
    collisions = [
        old for old, new in zip(df.columns, new_names) if name_counts[new] > 1
    ]
    if collisions:
        raise ValueError(f"Columns {collisions} get the same snake_case name")
    return df if new_names == df.columns else df.toDF(*new_names)
