"""Reader for the nightly export archive: one ``raw_<table>.parquet`` dataset per table.

Updated records are re-exported in full, so ids are not unique. Rows with the same ``id`` and
``exported_at`` are exact duplicates. Yearly tables store the source file's year in ``file_year``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DatetimeType, NumericType

from askhouse.functions.dates import timestamp_literal
from askhouse.model import Dataset
from askhouse.operators.dedup import first_per_key
from askhouse.operators.joins import union_all
from askhouse.sources import Extract


def get_latest_records(df: DataFrame) -> DataFrame:
    """Return the latest exported row for each id. Only columns used downstream are shuffled.

    If all columns are numeric or datetime, a hash aggregation is used to avoid two sorts. Applying
    ``max_by`` per column cannot mix record versions, because tied rows are exact duplicates.
    """
    if not all(
        isinstance(field.dataType, NumericType | DatetimeType) for field in df.schema
    ):
        return first_per_key(df, ["id"], [F.desc("exported_at")])
    value_cols = (name for name in df.columns if name != "id")
    return df.groupBy("id").agg(
        *(F.max_by(name, "exported_at").alias(name) for name in value_cols)
    )


def with_string_year(df: DataFrame) -> DataFrame:
    """Replace ``file_year``, if present, with a string ``year`` to match the silver schema."""
    if "file_year" not in df.columns:
        return df
    return df.withColumn("year", F.col("file_year").cast("string")).drop("file_year")


@dataclass(frozen=True)
class Exports:
    """The exports under ``location``, optionally filtered to ``start <= exported_at < end``.

    Each table's file listing is cached on first read.
    """

    spark: SparkSession
    location: str
    start: datetime | None = None
    end: datetime | None = None
    _opened: dict[str, DataFrame] = field(
        default_factory=dict, repr=False, compare=False
    )

    def since(self, start: datetime) -> Exports:
        return replace(self, start=start)

    def before(self, end: datetime) -> Exports:
        return replace(self, end=end)

    def rows(self, table: str) -> DataFrame:
        """Return the raw rows, including duplicates and superseded versions."""
        if table not in self._opened:
            path = f"{self.location}/raw_{table}.parquet"
            self._opened.setdefault(table, self.spark.read.parquet(path))
        df = self._opened[table]
        if self.start:
            df = df.filter(F.col("exported_at") >= timestamp_literal(self.start))
        if self.end:
            df = df.filter(F.col("exported_at") < timestamp_literal(self.end))
        return df

    def delivery(self, table: str) -> DataFrame:
        """Return the raw rows with the schema that a silver load expects."""
        return with_string_year(self.rows(table))

    def latest(self, table: str) -> DataFrame:
        """Return the latest record for each id, with the silver table's schema."""
        return with_string_year(get_latest_records(self.rows(table)))

    def years(self, *tables: str) -> list[int]:
        """Return the sorted, distinct years present in any of the given yearly tables."""
        years_df = union_all(
            self.rows(table).select("file_year") for table in tables
        ).distinct()
        return sorted(row.file_year for row in years_df.collect())

    def read(self, dataset: Dataset) -> DataFrame:
        """Read the rows of one source file, without the ``file_year`` column."""
        df = self.rows(dataset.table)
        if dataset.year is None:
            return df
        return df.filter(F.col("file_year") == dataset.year).drop("file_year")

    def extracts(self, datasets: Sequence[Dataset]) -> list[Extract]:
        if len(datasets) < 2:
            return [Extract(self.read(dataset), [dataset]) for dataset in datasets]
        year_filter = F.col("file_year").isin([dataset.year for dataset in datasets])
        return [Extract(self.rows(datasets[0].table).filter(year_filter), datasets)]
