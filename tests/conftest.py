import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from ontime.session import build_session
from ontime.settings import (
    MAX_BROADCAST_BYTES,
    MAX_GROUP_ROWS,
    MAX_HEAP_STATE_ROWS_PER_CORE,
)
from tests.awkward_data import write_edge_case_tables
from tests.support import settings


def sample_data_dir(scale_factor: str) -> str:
    """Return the directory of the sample tables for the given scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the sample tables in {scale_factor}/.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """A local SparkSession in a time zone with daylight saving. Results must not depend on the time zone."""
    session = build_session(
        "ontime-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """A data directory with about 30,000 flights."""
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    """A data directory with about 300,000 flights, enough for the minimum model quality thresholds to apply."""
    return sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """A data directory of small edge-case tables with nulls, ties, duplicates, hot keys and boundary values."""
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(output_dir)
    return str(output_dir)


@pytest.fixture
def tight_limits(spark: SparkSession) -> Iterator[None]:
    """Lower the size thresholds so that small tables exercise the code paths for very large ones."""
    limits = {
        MAX_BROADCAST_BYTES: "0",
        MAX_GROUP_ROWS: "5",
        MAX_HEAP_STATE_ROWS_PER_CORE: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, limits):
        yield


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the sample and edge-case data directories."""
    return request.getfixturevalue(f"{request.param}_dir")
