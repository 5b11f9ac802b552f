"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from ledgerloft.operators.skew import MIN_SHARE_ROWS_SETTING
from ledgerloft.session import build_session, changed_settings
from tests.odd_data import write_edge_case_data


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A local session in a time zone with daylight saving time, which must not affect any result."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


def get_sample_folder(name: str) -> str:
    """Return the path of a sample dataset under `TEST_DATA_DIR`."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir():
    """The smallest sample dataset."""
    return get_sample_folder("sf0.001")


@pytest.fixture(scope="session")
def sample_dir():
    """A sample dataset large enough to evaluate models and estimates."""
    return get_sample_folder("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    """The largest sample dataset, for metrics that need many rare cases."""
    return get_sample_folder("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """An edge-case dataset, skewed so that one customer has a third of the rows."""
    return write_edge_case_data(tmp_path_factory.mktemp("odd"))


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    """Parametrize a test over the sample and edge-case datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def as_if_large(spark):
    """Force the large-data code paths: split even small groups and disable automatic broadcast joins."""
    settings = {
        MIN_SHARE_ROWS_SETTING: "1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with changed_settings(spark, settings):
        yield
