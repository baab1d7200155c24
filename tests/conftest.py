import os

import pytest

from tabstack.session import build_session
from tests import sample_tables

# Keep parallelism low: the tests run thousands of tiny jobs, which are faster with few tasks.
SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.default.parallelism": "3",
    "spark.driver.memory": "4g",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    """Directory of generated tables at the smallest scale factor."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Directory of handwritten tables with edge-case rows."""
    return sample_tables.write(
        tmp_path_factory.mktemp("odd"), sample_tables.EDGE_CASE_TABLES
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Directory with an empty version of every table."""
    return sample_tables.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def set_conf(spark):
    """Override a Spark config value for one test."""
    original_values = {}

    def override_conf(key, value):
        original_values.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield override_conf
    for key, value in original_values.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def set_limit(set_conf):
    """Lower a size limit for one test, so small inputs exercise the large-data code path."""
    return lambda limit, value: set_conf(limit.key, value)
