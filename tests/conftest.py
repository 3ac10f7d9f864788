import os
import time
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tallyhouse.operators import parties, prefilter, skew
from tallyhouse.session import build_session
from tallyhouse.sources.workspace import Workspace
from tests.support import settings


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    # Collected timestamps use the process time zone, and the tests' expected values are in UTC.
    os.environ["TZ"] = "UTC"
    time.tzset()
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"}
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture
def as_if_large(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> Iterator[None]:
    """Force the large-data code paths by disabling partition coalescing and size-based broadcast joins."""
    monkeypatch.setattr(parties, "MAX_BROADCAST_USERS", 0)
    monkeypatch.setattr(prefilter, "MAX_HASHES", 0)
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)
    conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, conf):
        yield


@pytest.fixture
def saved_tables(monkeypatch: pytest.MonkeyPatch) -> list[list[str]]:
    """Record the columns of each intermediate table saved during the test. Each entry is one pass over the data."""
    saved_columns, original_save = [], Workspace.save

    def spy_save(workspace, df):
        saved_columns.append(df.columns)
        return original_save(workspace, df)

    monkeypatch.setattr(Workspace, "save", spy_save)
    return saved_columns
