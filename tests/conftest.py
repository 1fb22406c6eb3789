import os
from pathlib import Path

import pytest

from retally.operators.slicing import GROUP_ROWS_CONF_KEY
from retally.session import build_session, default_settings
from retally.sources.commits import AppendOnlyTable
from tests import awkward


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "3g",
        # Test runs are too short to benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Results must not depend on the time zone, so the tests use an unusual one.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


def get_sample_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_data():
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_data():
    return get_sample_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("awkward")
    awkward.write_datasets(data_dir)
    return str(data_dir)


@pytest.fixture
def small_groups(spark):
    """Lower the hot key threshold to 40 rows so that small inputs exercise slicing and sharding."""
    with default_settings(spark, {GROUP_ROWS_CONF_KEY: "40"}):
        yield


@pytest.fixture
def two_partitions(spark):
    """Use two shuffle partitions, since two state stores start much faster than eight."""
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


@pytest.fixture
def stored_rows_opened(monkeypatch):
    """Record the number of rows in the files selected by each read of a keyed table."""
    row_counts = []
    original_read = AppendOnlyTable.read

    def counting_read(self, names=None):
        df = original_read(self, names)
        if "_version" in df.columns:
            row_counts.append(df.count())
        return df

    monkeypatch.setattr(AppendOnlyTable, "read", counting_read)
    return row_counts
