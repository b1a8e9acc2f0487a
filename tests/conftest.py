import os
from pathlib import Path

import pytest

from faultledger.operators import skew
from faultledger.session import build_session
from faultledger.sources import versioned
from faultledger.sources.lake import Lake
from tests.support.messy import generate_messy_tables
from tests.support.records import publish

# The test tables are so small that the JVM's optimising JIT compiler would cost more time than it saves.
QUICK_START_JVM = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": QUICK_START_JVM,
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # A large UTC offset and daylight saving expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def published_dir(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytest.ExitCode.USAGE_ERROR,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


@pytest.fixture(scope="session")
def small_dir():
    return published_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return published_dir("sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory):
    return publish(tmp_path_factory.mktemp("messy"), generate_messy_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return publish(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def small_keys_can_be_hot(monkeypatch):
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 1)


@pytest.fixture
def tasks_take_ten_rows(monkeypatch):
    monkeypatch.setattr("faultledger.session.ROWS_PER_TASK", 10)


@pytest.fixture
def tables_fold_often(monkeypatch):
    monkeypatch.setattr(versioned, "FOLD_EVERY", 2)
