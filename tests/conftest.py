import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from jobflow import build_session, configure
from jobflow.operators.keyed import PREFILTER_THRESHOLD_CONF
from jobflow.operators.ordered import SLICE_ROWS_SETTING
from tests.odd_world import OddWorld
from tests.side_by_side import run_module_concurrently
from tests.world import InputTablesBuilder


def pytest_pyfunc_call(pyfuncitem: pytest.Function) -> bool | None:
    return (
        run_module_concurrently(pyfuncitem, pyfuncitem.funcargs["fixture_source"])
        or None
    )


@pytest.fixture(autouse=True)
def fixture_source(request) -> pytest.FixtureRequest:
    return request


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def strained_spark(spark) -> SparkSession:
    """Return a session that forces large-table code paths on small inputs and uses a time zone far from UTC."""
    session = configure(spark.newSession())
    session.conf.set(SLICE_ROWS_SETTING, "10")
    session.conf.set(PREFILTER_THRESHOLD_CONF, "0")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "Pacific/Chatham")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_world(spark, tmp_path_factory) -> OddWorld:
    return OddWorld(spark, tmp_path_factory.mktemp("odd")).fill(seed=1)


@pytest.fixture(scope="session")
def odd_folder(odd_world) -> str:
    return odd_world.folder()


@pytest.fixture
def world(spark, tmp_path) -> InputTablesBuilder:
    return InputTablesBuilder(spark, tmp_path)
