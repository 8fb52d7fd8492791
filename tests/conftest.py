from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import chdir

import pytest
from pyspark.sql import SparkSession

from tallyhound.session import build_session, session_settings
from tests.helpers import SCHEMAS, FORCE_SPLIT_CONF, write_tables
from tests.odd_tables import make_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "2g",
        # Tests run many small jobs, which benefit from fast JIT compilation and a small young generation.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn400m -XX:TieredStopAtLevel=1"
        " -XX:ReservedCodeCacheSize=512m",
        "spark.buffer.pageSize": "1m",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the session time zone, so test with one far from UTC.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    # Start outside the repository so that, as on a cluster, Python workers cannot import the library from the cwd.
    with chdir(tmp_path_factory.mktemp("workers")):
        session = build_session(settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(params=["small", "split"])
def either_route(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[None]:
    """Run a test once with default thresholds and once with group splitting forced and broadcasts disabled."""
    with session_settings(spark, FORCE_SPLIT_CONF if request.param == "split" else {}):
        yield


@pytest.fixture(scope="session")
def samples() -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(samples: str) -> str:
    return os.path.join(samples, "sf0.001")


@pytest.fixture(scope="session")
def larger_dir(samples: str) -> str:
    return os.path.join(samples, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), **dict.fromkeys(SCHEMAS, ()))
