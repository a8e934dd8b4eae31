from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from scripdesk.operators.joins import BROADCAST_SETTING
from scripdesk.session import build_session, temporary_settings
from scripdesk.sources.schemas import SCHEMAS
from tests.awkward import generate_edge_case_tables
from tests.support import get_data_folder, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a SparkSession in a time zone with daylight saving. Results must not depend on the session time zone."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.leafNodeDefaultParallelism": "2",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def without_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Disable broadcast joins and AQE partition coalescing so that small inputs are planned like large ones."""
    settings = {
        BROADCAST_SETTING: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with temporary_settings(spark, settings):
        yield


@pytest.fixture(scope="session")
def folders(tmp_path_factory: pytest.TempPathFactory) -> dict[str, str]:
    """Return the paths of three complete input datasets: typical, edge-case and empty."""
    return {
        "ordinary": get_data_folder("sf0.001"),
        "awkward": write_tables(
            tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
        ),
        "empty": write_tables(
            tmp_path_factory.mktemp("empty"), dict.fromkeys(SCHEMAS, ())
        ),
    }


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")
