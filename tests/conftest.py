import os
import uuid

import pytest
from hypothesis import HealthCheck, settings

from tests.awkward_tables import LARGE_TABLE_CONF, write_edge_case_tables
from tests.builders import tickets
from ticketmill import Lake, build_session
from ticketmill.session import settings_applied

# Each Hypothesis example runs a Spark job, so use a few examples with many rows each.
settings.register_profile(
    "spark",
    max_examples=6,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.default.parallelism": "2",
            "spark.driver.memory": "3g",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def lake(spark, tmp_path):
    """Yield an empty lake. Test inputs are tiny, so two shuffle partitions and state stores are enough."""
    with settings_applied(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield Lake(spark, str(tmp_path / "lake"), f"test_{uuid.uuid4().hex}")


@pytest.fixture
def export(spark, tmp_path):
    """Provide a function that writes tickets to a new Parquet export and returns its path."""

    def write_export(*rows: dict) -> str:
        path = str(tmp_path / f"export-{uuid.uuid4().hex}")
        tickets(spark, *rows).write.parquet(path)
        return path

    return write_export


def _get_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with the input tables in sf0.001/ and sf0.01/",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def small_tables():
    return _get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_tables():
    return _get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def as_if_large(spark):
    with settings_applied(spark, LARGE_TABLE_CONF):
        yield
