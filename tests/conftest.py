"""Shared fixtures."""

import pytest

from tests.awkward_data import write_input_tables
from tests.settings import LARGE_SCALE_CONF, LOCAL_SPARK_CONF
from tickloom.session import create_session, overridden
from tickloom.sources.lakehouse import Lakehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    warehouse_conf = {
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse"))
    }
    session = create_session(LOCAL_SPARK_CONF | warehouse_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_input_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_input_tables(tmp_path_factory.mktemp("empty"), size=0)


@pytest.fixture
def lake(spark, tmp_path) -> Lakehouse:
    return Lakehouse(spark, str(tmp_path / "lake"))


@pytest.fixture
def at_scale(spark):
    with overridden(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture(params=["small", "at_scale"])
def any_scale(request):
    """Run a test once with the default limits and once with ``LARGE_SCALE_CONF``."""
    if request.param == "at_scale":
        request.getfixturevalue("at_scale")
