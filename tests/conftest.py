import os

import pytest

from matchform.session import build_session
from tests.support import large_data_paths, write_tables


def _sample_data_path(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables sf0.001 and sf0.01.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        local_cores=4,
        settings={"spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared"))},
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to the smallest sample dataset."""
    return _sample_data_path("sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir():
    """Return the path to a sample with every kind of data quality issue and enough fixtures to train a model."""
    return _sample_data_path("sf0.01")


@pytest.fixture
def tables(spark, tmp_path_factory):
    """Return a factory that writes rows as input tables (others are left empty) and returns their directory."""
    return lambda **rows: write_tables(tmp_path_factory.mktemp("tables"), **rows)


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def as_if_large(spark):
    with large_data_paths(spark):
        yield
