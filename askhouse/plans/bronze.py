"""Bronze layer: ingest raw source datasets, one Parquet folder per dataset."""

from collections.abc import Sequence
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from askhouse.concurrency import run_concurrently
from askhouse.functions.dates import utc_now
from askhouse.functions.names import normalize_column_names, snake_case
from askhouse.model import Dataset
from askhouse.operators.counter import RowCounter
from askhouse.operators.joins import union_all
from askhouse.plans.profiles import FULL, Profile
from askhouse.plans.report import RowCount, log_row_count
from askhouse.settings import parquet_codec, small_splits
from askhouse.sources import Extract, Source
from askhouse.sources.folders import SWAP_DIR
from askhouse.storage.files import Location

# Each load gets a subfolder here that first stages its new files, then archives the replaced ones.
_LOADS = "_loads"


def land(extract: Extract, root: str) -> list[RowCount]:
    """Overwrite only the extract's datasets, normalizing column names to snake_case.

    Folders are swapped only after the write succeeds, and previous loads are retained. If a swap
    is interrupted, reads of the table fail until the dataset is reloaded.
    """
    df = normalize_column_names(extract.rows)
    datasets = extract.datasets
    bronze_dir = Location(df.sparkSession, root)
    load_dir = bronze_dir / f"{_LOADS}/{datasets[0].folder}-{utc_now():%Y%m%dT%H%M%S%f}"
    row_counts = []
    for dataset, staging_dir, num_rows in _write(df, datasets, load_dir / "incoming"):
        _swap_dataset_folder(bronze_dir, dataset.folder, staging_dir, load_dir)
        row_counts.append(log_row_count(dataset.folder, "landed", num_rows))
    return row_counts


def _swap_dataset_folder(
    bronze_dir: Location, folder: str, staging_dir: Location, load_dir: Location
) -> None:
    """Promote staged files through a swap folder whose existence marks the swap as in progress."""
    (bronze_dir / SWAP_DIR).make_folder()
    pending_dir = bronze_dir / SWAP_DIR / folder
    current_dir = bronze_dir / folder
    if pending_dir.exists():
        # Complete the interrupted swap first, because the marker is about to be briefly removed.
        if current_dir.exists():
            current_dir.move_to(load_dir / f"{folder}.stopped")
        pending_dir.move_to(current_dir)
    staging_dir.move_to(pending_dir)
    if current_dir.exists():
        current_dir.move_to(load_dir / folder)
    pending_dir.move_to(current_dir)


def _write(
    df: DataFrame, datasets: Sequence[Dataset], output_dir: Location
) -> list[tuple[Dataset, Location, int]]:
    """Write all datasets in one pass and return each with its output folder and row count."""
    codec = parquet_codec(df.sparkSession)
    if len(datasets) == 1:
        counter = RowCounter()
        counter.watch(df).write.parquet(output_dir.uri, compression=codec)
        return [(datasets[0], output_dir, counter.total)]

    observation = Observation()
    year_counts = (
        F.count_if(F.col("file_year") == d.year).alias(d.folder) for d in datasets
    )
    writer = df.observe(observation, *year_counts).write
    writer.parquet(output_dir.uri, partitionBy="file_year", compression=codec)
    outputs = [
        (d, output_dir / f"file_year={d.year}", observation.get[d.folder])
        for d in datasets
    ]
    for _, partition_dir, num_rows in outputs:
        if not num_rows:
            df.drop("file_year").limit(0).write.parquet(partition_dir.uri)
    return outputs


def list_obsolete_load_folders(spark: SparkSession, root: str) -> list[str]:
    """List folders that contain replaced files or failed loads. Call this only between loads.

    Previous files of a dataset whose swap was interrupted are excluded.
    """
    bronze_dir = Location(spark, root)
    pending_swaps = set((bronze_dir / SWAP_DIR).children())
    load_dirs = (
        bronze_dir / _LOADS / name for name in (bronze_dir / _LOADS).children()
    )
    return [
        load_dir.uri
        for load_dir in load_dirs
        if pending_swaps.isdisjoint(load_dir.children())
    ]


def run_bronze(source: Source, root: str, profile: Profile = FULL) -> list[RowCount]:
    """Ingest the profile's datasets. Nothing is written if any source is missing."""
    read_tasks = (
        partial(source.extracts, profile.datasets(table)) for table in profile.landed
    )
    extracts = chain(*run_concurrently(source.spark, read_tasks))
    load_tasks = (partial(land, extract, root) for extract in extracts)
    with small_splits(source.spark):
        return list(chain(*run_concurrently(source.spark, load_tasks)))


def inventory(spark: SparkSession, root: str) -> DataFrame:
    """Scan each dataset for its id column name, row count, distinct id count and latest export."""

    def summarize_dataset(folder: str) -> DataFrame:
        df = spark.read.parquet(f"{root}/{folder}")
        original_names = {snake_case(name): name for name in df.columns}
        return df.agg(
            F.lit(folder).alias("dataset"),
            F.lit(original_names["id"]).alias("id_column"),
            F.count("*").alias("num_rows"),
            F.count_distinct(original_names["id"]).alias("num_ids"),
            F.max(original_names.get("exported_at", F.lit(None))).alias("last_export"),
        )

    folders = [name for name in Location(spark, root).children() if name[0] not in "_."]
    return union_all(
        run_concurrently(spark, (partial(summarize_dataset, name) for name in folders))
    )
