import os
import sys
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from casewright.operators import joins
from casewright.schema import TABLE_SCHEMAS
from tests.awkward_data import generate_edge_case_tables
from tests.support import append_rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    os.environ.setdefault("PYSPARK_PYTHON", sys.executable)
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # Reduce planning and compilation overhead, which dominates the suite's many small jobs.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        # A half-hour UTC offset and a March DST change expose any dependence on the time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = (
        SparkSession.builder.master("local[*]").config(map=spark_conf).getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def no_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins to get the plans used for large tables."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def eager_salting(no_broadcasts: None, monkeypatch: pytest.MonkeyPatch) -> None:
    """Make hot-key detection sensitive enough to trigger salting on small tables."""
    monkeypatch.setattr(joins, "_SAMPLED_SHARE", 1.0)
    monkeypatch.setattr(joins, "_ROWS_PER_SALT", 4)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return append_rows(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return append_rows(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(TABLE_SCHEMAS, ())
    )


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the sample tables and the edge-case tables."""
    return request.getfixturevalue(request.param)
