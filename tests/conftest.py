import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from barlake.scratch import CHECKPOINT_DIR
from barlake.session import build_session
from barlake.sources.lake import Lake
from tests.support import LARGE_SCALE_CONF, configured


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a session in a time zone with daylight saving time to expose unintended timestamp conversions."""
    session = build_session(
        4,
        {
            CHECKPOINT_DIR: str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.codegen.cache.maxEntries": "1000",
            "spark.buffer.pageSize": "1m",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(params=["small", "as_if_huge"])
def any_scale(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[None]:
    """Run a test twice: with default settings, then with split series, salted joins and broadcasting disabled."""
    with configured(spark, LARGE_SCALE_CONF if request.param == "as_if_huge" else {}):
        yield


@pytest.fixture(scope="session")
def snapshot() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample snapshots")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture
def lake(spark: SparkSession, tmp_path: Path) -> Lake:
    return Lake.at(spark, str(tmp_path / "my lake"))
