import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from hypothesis import HealthCheck, Phase, settings
from pyspark.sql import SparkSession

from loanloom.session import build_session
from loanloom.sources.warehouse import Warehouse
from tests.awkward_book import write_edge_case_book
from tests.samples import write_exports

# Each example is a whole batch of values and runs a Spark job, so use few examples and disable shrinking.
settings.register_profile(
    "spark",
    max_examples=4,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.driver.memory": "6g",
            # On tables this small, the overhead of the JVM's optimising JIT compiler outweighs the speedup.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            f" -Dderby.stream.error.file={temp_dir / 'derby.log'}",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def cluster_like(spark: SparkSession) -> SparkSession:
    """Return a session that plans small tables like large ones and varies settings that must not affect results."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "4")
    session.conf.set("spark.sql.ansi.enabled", "false")
    session.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    session.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    return session


@pytest.fixture(scope="session")
def small_book() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_book(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_book(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_book(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_exports(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"), publish=False)
