"""Bronze readers for ``<table>`` and ``<table>_<year>`` Parquet folders and streaming output."""

from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askhouse.functions.names import column, normalize_column_names, snake_case
from askhouse.functions.text import year_from_path
from askhouse.model import Dataset
from askhouse.operators.joins import union_all
from askhouse.sources.exports import with_string_year
from askhouse.storage.files import Location

# Staging folder for new files while they are swapped with a dataset's existing files.
SWAP_DIR = "_swapping"

_PARQUET_GLOB = "*.parquet"
# File sink metadata log. If a folder has one, Spark reads only the files committed to the log.
_STREAM_LOG = "_spark_metadata"


def streamed_folder(root: str, table: str) -> str:
    """Return the table's streaming sink path, separate from folders that batch loads overwrite."""
    return f"{root}/_streamed/{table}"


def scan_static(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read a non-yearly table's batch folder, with snake_case columns, plus any streamed rows."""
    bronze = Location(spark, root)
    _check_no_incomplete_swaps(bronze, table)
    dfs = _read_streamed_rows(spark, root, table)
    if not dfs or (bronze / table).exists():
        dfs.insert(0, _scan_folder(spark, bronze / table))
    return union_all(dfs)


def scan_yearly(
    spark: SparkSession, root: str, table: str, years: Iterable[int] | None = None
) -> DataFrame:
    """Union all ``<table>_*`` folders, or only those for ``years``, and add a ``year`` column.

    Column naming, order and presence may vary across folders and across files in a folder. The
    year is a literal per folder, so filtering on it prunes the other folders. Streamed rows are
    included.
    """
    bronze = Location(spark, root)
    _check_no_incomplete_swaps(bronze, table)
    existing_names = bronze.children()
    file_year_dfs = _read_streamed_rows(spark, root, table)
    if table in existing_names:
        file_year_dfs.append(_scan_folder(spark, bronze / table))
    if years is None:
        candidates = (name for name in existing_names if name.startswith(f"{table}_"))
        folders = [
            name for name in candidates if (bronze / name).last_match(_PARQUET_GLOB)
        ]
    else:
        years = sorted(set(years))
        file_year_dfs = [
            df.filter(F.col("file_year").isin(years)) for df in file_year_dfs
        ]
        candidates = (Dataset(table, year).folder for year in years)
        folders = [
            name for name in candidates if name in existing_names or not file_year_dfs
        ]

    dfs = [with_string_year(df) for df in file_year_dfs]
    for folder in folders:
        year = year_from_path(F.lit(f"{folder}/"))
        dfs.append(_scan_folder(spark, bronze / folder).withColumn("year", year))
    if not dfs:
        raise FileNotFoundError(f"There is no {table}_* folder under {root}")
    return union_all(dfs)


def _check_no_incomplete_swaps(bronze: Location, table: str) -> None:
    for folder in (bronze / SWAP_DIR).children():
        if folder == table or folder.startswith(f"{table}_"):
            raise OSError(
                f"A load of {folder} is running or was stopped halfway; land it again"
            )


def _read_streamed_rows(spark: SparkSession, root: str, table: str) -> list[DataFrame]:
    folder = Location(spark, streamed_folder(root, table))
    has_files = folder.last_match(_PARQUET_GLOB) or folder.last_match("file_year=*")
    return [spark.read.parquet(folder.uri)] if has_files else []


def _scan_folder(spark: SparkSession, folder: Location) -> DataFrame:
    """Read a folder with schema merging, coalescing columns that share a snake_case name."""
    if (folder / _STREAM_LOG).exists():
        raise ValueError(
            f"{folder.uri} holds a stream's output, which belongs under _streamed"
        )
    df = spark.read.parquet(folder.uri, pathGlobFilter=_PARQUET_GLOB, mergeSchema=True)
    variants = defaultdict(list)
    for name in df.columns:
        variants[snake_case(name)].append(name)
    if len(variants) == len(df.columns):
        return normalize_column_names(df)

    for names in variants.values():
        cols = [column(name) for name in names]
        if (
            len(cols) > 1
            and not df.filter(F.least(*cols) != F.greatest(*cols)).isEmpty()
        ):
            raise ValueError(
                f"Columns {names} get the same snake_case name, but differ in a row"
            )
    coalesced = (
        F.coalesce(*map(column, names)).alias(name) for name, names in variants.items()
    )
    return df.select(*coalesced)
