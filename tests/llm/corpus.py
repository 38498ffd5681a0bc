"""Helpers for building small synthetic test corpora."""

from collections.abc import Iterable
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

# Column names that the operators use internally.
CLASHING_NAMES = (
    "row page host lines cut key count features label fold raw probability prediction component "
    "digest start bytes block number id part place tile slot pool piece _shard _position a.b"
).split()


def words(
    rng: Random, count: int, alphabet: str = "abcdefghijklmnopqrstuvwxyzé"
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(count)]


def prose(rng: Random, num_words: int) -> str:
    return " ".join(words(rng, num_words))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, "doc_id long, text string", rows)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    names = [name for name in CLASHING_NAMES if name not in df.columns]
    return df.select("*", *(F.lit(name).alias(name) for name in names))


def read_column(folder: str, table_name: str, column_name: str) -> dict:
    """Read a sample table column into a dict keyed by the table's first column."""
    table = pq.read_table(f"{folder}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column_name].to_pylist()))
