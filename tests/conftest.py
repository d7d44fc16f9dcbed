from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.awkward import write_edge_case_tables
from tests.support import sample_dir, start_spark


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = start_spark(tmp_path_factory.mktemp("shared"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the directory of the smallest sample dataset."""
    return sample_dir("sf0.001")


@pytest.fixture(scope="session")
def awkward(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a small edge-case dataset and return its directory."""
    data_dir = str(tmp_path_factory.mktemp("awkward"))
    write_edge_case_tables(data_dir)
    return data_dir


@pytest.fixture
def output(tmp_path) -> str:
    """Return an output path that does not exist yet."""
    return f"{tmp_path}/output"
