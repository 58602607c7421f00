from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from parcelmood.session import build_session
from tests import made_up
from tests.settings import DISTRIBUTED, session_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.shuffle.partitions": "8",
            # Use a zone with daylight saving time; results must not depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.driver.memory": "4g",
            # The tests run thousands of tiny jobs, too short to benefit from the optimizing JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m "
            "-XX:+UseParallelGC -XX:MetaspaceSize=400m",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny_tables() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def small_tables() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    return made_up.write_tables(tmp_path_factory.mktemp("odd"), made_up.EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def learnable_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    return made_up.write_tables(
        tmp_path_factory.mktemp("learnable"),
        {"processed_orders": made_up.generate_training_rows()},
    )


@pytest.fixture(params=["learnable_tables", "small_tables"])
def feature_tables(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over synthetic feature rows with edge cases and the provided test dataset."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    return made_up.write_tables(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(made_up.EDGE_CASE_ROWS, ())
    )


@pytest.fixture
def distributed(spark: SparkSession) -> Iterator[None]:
    """Force every operator to use its execution plan for large inputs."""
    with session_settings(spark, DISTRIBUTED):
        yield


@pytest.fixture(params=["small", "distributed"])
def either_plan(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[None]:
    with session_settings(spark, DISTRIBUTED if request.param == "distributed" else {}):
        yield
