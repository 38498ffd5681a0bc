"""Readers for site exports, yearly files served from URLs, and bronze folders."""

from collections.abc import Sequence
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession

from askhouse.model import Dataset


class Extract(NamedTuple):
    """Source rows sharing a schema. ``file_year`` identifies the dataset if there are several."""

    rows: DataFrame
    datasets: Sequence[Dataset]


class Source(Protocol):
    """A data source for bronze ingestion."""

    spark: SparkSession

    def extracts(self, datasets: Sequence[Dataset]) -> list[Extract]:
        """Extract the given datasets of one table in full, using as few reads as possible."""
