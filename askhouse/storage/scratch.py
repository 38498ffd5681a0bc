"""Materialize intermediate results in the cluster's shared checkpoint folder.

Materializing truncates lineage, so a result survives executor loss without recomputation and the
optimizer has accurate size statistics.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from askhouse.storage.files import TemporaryFolder

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)
_folders: WeakKeyDictionary[DataFrame, TemporaryFolder] = WeakKeyDictionary()


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="askhouse-"))
    return sc.getCheckpointDir()


def _new_folder(spark: SparkSession, purpose: str) -> TemporaryFolder:
    folder = TemporaryFolder(spark, _shared_folder(spark), purpose)
    if (exit_stack := _scope.get()) is not None:
        exit_stack.callback(folder.remove)
    return folder


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty shared folder, deleted when its scratch scope or the application exits."""
    return _new_folder(spark, purpose).uri


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete scratch folders this thread created in the block. For long-running jobs."""
    with ExitStack() as exit_stack:
        exit_stack.callback(_scope.reset, _scope.set(exit_stack))
        yield


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to scratch space and read them back in ``spark`` or their own session."""
    spark = spark or rows.sparkSession
    folder = _new_folder(spark, "result")
    rows.write.parquet(f"{folder.uri}/rows")
    materialized_df = spark.read.schema(rows.schema).parquet(f"{folder.uri}/rows")
    _folders[materialized_df] = folder
    return materialized_df


def materialize_in_scope(job: Callable[..., DataFrame], *args: Any) -> DataFrame:
    """Run ``job``, materialize its result, and delete its intermediate scratch folders."""
    outer_scope = _scope.get()
    with scratch_scope():
        result_df = job(*args)
        _scope.set(outer_scope)
        return materialize(result_df)


def release(*dfs: DataFrame) -> None:
    """Delete the files backing results of :func:`materialize`. They must not be read afterwards."""
    for df in dfs:
        _folders.pop(df).remove()


def materialize_and_measure(rows: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Like :func:`materialize`, but also return an aggregate metric observed during the write."""
    observation = Observation()
    materialized_df = materialize(rows.observe(observation, metric.alias("value")))
    return materialized_df, observation.get["value"]


def materialize_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also return the row count."""
    return materialize_and_measure(rows, F.count(F.lit(1)))
