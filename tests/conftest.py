from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from careatlas.session import build_session, materialized
from careatlas.sources import records
from tests import awkward_tables
from tests.support import LARGE_TABLE_CONF, session_conf


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    conf = {
        "spark.master": "local[4]",
        "spark.sql.shuffle.partitions": "4",
        # With tables this small, query planning and code generation dominate the runtime.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:MetaspaceSize=512m -XX:ReservedCodeCacheSize=512m",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.codegen.useIdInClassName": "false",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.buffer.pageSize": "1m",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    return build_session("careatlas tests", conf)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Directory of realistic input tables with a few thousand facilities."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Directory of small input tables in which nearly every value is null, duplicated, tied or malformed."""
    return awkward_tables.write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Directory of empty input tables."""
    return awkward_tables.write(tmp_path_factory.mktemp("empty"), size=0)


@pytest.fixture
def output_dir(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    with session_conf(spark, LARGE_TABLE_CONF):
        yield


@pytest.fixture(params=[{}, LARGE_TABLE_CONF], ids=["small", "as_if_large"])
def either_size(spark: SparkSession, request: pytest.FixtureRequest) -> Iterator[None]:
    with session_conf(spark, request.param):
        yield


@pytest.fixture
def stored_by_reader(monkeypatch: pytest.MonkeyPatch) -> list[int]:
    """Record the row count of each intermediate table materialized by the delimited file reader."""
    row_counts = []

    def materialize_and_count(df: DataFrame) -> DataFrame:
        materialized_df = materialized(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(records, "materialized", materialize_and_count)
    return row_counts
