import os
from pathlib import Path

import pytest

from runsheet.session import get_session
from runsheet.sources.scratch import ScratchFolder
from runsheet.sources.table_folder import TableFolder
from runsheet.sources.warehouse import Warehouse
from tests.awkward_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        # The suite runs many small tests, so favor fast JIT compilation over full optimization.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.ui.explainMode": "simple",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        # A time zone with DST exposes any expression that converts local timestamps.
        "spark.sql.session.timeZone": "America/New_York",
    }
    # Retry failed tasks once to mimic cluster behavior.
    session = get_session("local[*, 2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_folder():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_sample(data_folder):
    """Return the path to the smallest sample dataset, for write-heavy tests."""
    return str(data_folder / "sf0.001")


@pytest.fixture(scope="session")
def sample(data_folder):
    """Return the path to a production-like sample dataset."""
    return str(data_folder / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """Generate the edge-case dataset and return its path."""
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def scratch(spark):
    with ScratchFolder(spark) as scratch_folder:
        yield scratch_folder


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of the test."""
    original_settings = {}

    def override_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def crash_before(monkeypatch):
    """Make the next attempt to publish a table fail, after its data has been written."""

    def inject_failure(target_table):
        original_publish = TableFolder.publish

        def failing_publish(folder, table, *args):
            if table.name == target_table.name:
                monkeypatch.setattr(TableFolder, "publish", original_publish)
                raise OSError("storage went away")
            original_publish(folder, table, *args)

        monkeypatch.setattr(TableFolder, "publish", failing_publish)

    return inject_failure
