import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from askhouse import settings
from askhouse.session import build_session
from askhouse.settings import session_options
from askhouse.storage import scratch
from askhouse.storage.layer import Lake
from askhouse.storage.table import Table
from tests.odd_site import write_edge_case_archive


@pytest.fixture(scope="session")
def java_classes(tmp_path_factory) -> Path:
    """A folder on the JVM classpath, for tests that compile a class."""
    return tmp_path_factory.mktemp("classes")


@pytest.fixture(scope="session")
def spark(tmp_path_factory, java_classes) -> SparkSession:
    return build_session(
        {
            # Retry failed tasks once to mimic cluster behaviour.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "4g",
            "spark.driver.extraClassPath": str(java_classes),
            "spark.log.level": "OFF",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        }
    )


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def site(data_dir) -> str:
    """An export archive large enough to evaluate estimates and models."""
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def odd_site(tmp_path_factory) -> str:
    """A small archive of edge cases: nulls, ties, duplicates and hot keys."""
    return write_edge_case_archive(tmp_path_factory.mktemp("odd_site"))


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake.at(spark, str(tmp_path / "lake"))


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(spark, str(tmp_path / "table"))


@pytest.fixture
def as_if_large(spark):
    """Override thresholds so small inputs exercise the hot-key and large-table code paths."""
    options = {settings.ROWS_PER_SHARD.key: "4", settings.PATCH_PERCENT.key: "100000"}
    with session_options(spark, options):
        yield


@pytest.fixture(params=["small", "large"])
def any_size(request):
    """Run the test with both the default settings and the :func:`as_if_large` overrides."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture
def scratch_folders(monkeypatch) -> list[Path]:
    """Track every scratch folder created during the test, including those later deleted."""
    created_folders = []
    original_new_folder = scratch._new_folder

    def track_new_folder(*args):
        folder = original_new_folder(*args)
        created_folders.append(Path(folder.uri))
        return folder

    monkeypatch.setattr(scratch, "_new_folder", track_new_folder)
    return created_folders
