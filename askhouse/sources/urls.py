"""Published source files: ``<base>/<table>.parquet`` and ``<base>/<table>/<year>.parquet``."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from urllib.parse import quote, unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askhouse.model import Dataset
from askhouse.operators.joins import union_all
from askhouse.sources import Extract
from askhouse.sources.http import read_http_parquet
from askhouse.storage.files import Location


def read_url(spark: SparkSession, url: str, ranged: bool = False) -> DataFrame:
    """Read a Parquet file from an HTTP(S) URL or file system URI, failing fast if it is missing.

    A file system URI may also point to a folder of part files. If ``ranged`` is set, a ``file:``
    URL or each of its part files is read by byte range, like an HTTP URL.
    """
    scheme = urlsplit(url).scheme
    if scheme in ("http", "https"):
        return read_http_parquet(spark, url)
    if ranged and scheme == "file":
        return read_http_parquet(spark, *_part_urls(spark, url))
    return spark.read.parquet(url)


def _part_urls(spark: SparkSession, url: str) -> list[str]:
    """List a folder's part file URLs, skipping markers and checksums, or a single file's URL."""
    location = Location(spark, unquote(url))
    if not location.is_folder():
        return [url]
    file_names = [
        name for name in location.children() if not name.startswith(("_", "."))
    ]
    if not file_names:
        raise FileNotFoundError(f"There are no parts in {url}")
    return [f"{url.rstrip('/')}/{quote(name)}" for name in file_names]


def year_url(base_url: str, year: int) -> str:
    return f"{base_url.rstrip('/')}/{year}.parquet"


def read_yearly_urls(
    spark: SparkSession, base_url: str, years: Iterable[int]
) -> DataFrame:
    """Union the files for the given years and add a ``source_file`` column."""
    urls = [year_url(base_url, year) for year in sorted(set(years))]
    if not urls:
        raise ValueError("Give at least one year")
    return union_all(
        read_url(spark, url).withColumn("source_file", F.lit(url.rpartition("/")[2]))
        for url in urls
    )


@dataclass(frozen=True)
class PublishedFiles:
    """A bronze source for the files published under ``base_url``; see :func:`read_url`."""

    spark: SparkSession
    base_url: str
    ranged: bool = False

    def read(self, dataset: Dataset) -> DataFrame:
        table_url = f"{self.base_url.rstrip('/')}/{dataset.table}"
        url = (
            f"{table_url}.parquet"
            if dataset.year is None
            else year_url(table_url, dataset.year)
        )
        return read_url(self.spark, url, self.ranged)

    def extracts(self, datasets: Sequence[Dataset]) -> list[Extract]:
        return [Extract(self.read(dataset), [dataset]) for dataset in datasets]
