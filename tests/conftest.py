import os
from pathlib import Path

import pytest

from gaugeyard.session import build_session
from gaugeyard.store.group import TableGroup
from gaugeyard.store.wide import WideStore
from tests import awkward_tables


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.driver.memory": "6g",
        # The tests run thousands of tiny jobs, too short to benefit from the optimising JIT.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        # An unusual UTC offset exposes results that depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session(cores=8, **spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return a directory containing a realistic sample of every input table."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    """Return a directory of small generated input tables that cover edge cases."""
    return awkward_tables.write(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def data_dir(request) -> str:
    """Parametrize a test over the edge-case and sample data directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def store(spark, tmp_path) -> WideStore:
    return WideStore(spark, str(tmp_path / "store"))


@pytest.fixture
def tables(spark, tmp_path) -> TableGroup:
    return TableGroup(spark, str(tmp_path / "tables"))
