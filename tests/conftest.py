"""Shared pytest fixtures for the Spark session and test data directories."""

import os
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack

import pytest
from pyspark.sql import SparkSession

from roadmetrics.operators import sizes
from roadmetrics.schemas import INPUT_SCHEMAS
from roadmetrics.session import build_session
from roadmetrics.warehouse.catalog import Warehouse
from tests.builders import make_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Create a local session in a DST-observing time zone far from the sensors', to expose time zone bugs."""
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # Test jobs are too short to benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path) -> Warehouse:
    """Create an empty warehouse."""
    return Warehouse(spark, f"test_{uuid.uuid4().hex}", str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the sample data directory: eight weeks of realistic input, about 120,000 readings."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_rows() -> dict[str, list[dict]]:
    """Build small input tables covering the edge cases their schemas allow."""
    return make_edge_case_tables()


@pytest.fixture(scope="session")
def odd_dir(
    tmp_path_factory: pytest.TempPathFactory, odd_rows: dict[str, list[dict]]
) -> str:
    """Create a data directory containing the edge-case tables."""
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_rows)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a data directory containing empty tables."""
    return write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(INPUT_SCHEMAS, [])
    )


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override Spark session config for one test, restoring it afterwards."""
    with ExitStack() as stack:

        def set_conf(key: str, value: object) -> None:
            stack.callback(spark.conf.set, key, spark.conf.get(key))
            spark.conf.set(key, value)

        yield set_conf


@pytest.fixture
def as_if_huge(monkeypatch: pytest.MonkeyPatch) -> None:
    """Lower the size thresholds so that small inputs use the query plans meant for large datasets."""
    monkeypatch.setattr(sizes, "MAX_ROWS_PER_TASK", -1)
    monkeypatch.setattr(sizes, "MAX_BROADCAST_BYTES", -1)
