from __future__ import annotations

import uuid
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from aisleflow.session import build_session, default_settings
from aisleflow.tables import Warehouse
from tests.odd_archive import write_edge_case_archive
from tests.support import SMALL_BLOCK_CONF, get_archive_path


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.memory": "4g",
        # Test jobs are too short to benefit from the JVM's optimizing (C2) JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.ui.showConsoleProgress": "false",
        # Use a time zone far from UTC to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kolkata",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(
        spark, str(tmp_path / "warehouse"), catalog=f"chain_{uuid.uuid4().hex[:12]}"
    )


@pytest.fixture
def landing(tmp_path: Path) -> Path:
    (tmp_path / "landing").mkdir()
    return tmp_path / "landing"


@pytest.fixture(scope="session")
def archive() -> str:
    return get_archive_path("sf0.01")


@pytest.fixture(scope="session")
def odd_archive(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_archive(tmp_path_factory.mktemp("odd-archive"))


@pytest.fixture(params=["archive", "odd_archive"])
def any_archive(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def tiny_blocks(spark: SparkSession) -> Iterator[None]:
    with default_settings(spark, SMALL_BLOCK_CONF):
        yield
