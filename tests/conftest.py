"""Shared Spark session and fleet fixtures."""

import os
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass, field

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from dwellwatch.operators.slicing import LARGE_KEY_SETTING
from dwellwatch.plans.registry import QUERIES
from dwellwatch.session import session_builder
from tests.compare import to_arrow_table, defined
from tests.fleets import generate_edge_case_fleet, write_fleet


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (
        session_builder("dwellwatch tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        # Test inputs are too small to benefit from the optimizing JIT compiler or large memory pages.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.buffer.pageSize", "1m")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def slicing_spark(spark) -> SparkSession:
    """Create a session with a low large-key threshold and a time zone far from UTC."""
    session = spark.newSession()
    session.conf.set(LARGE_KEY_SETTING, "30")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    return session


@dataclass
class FleetQueryRunner:
    """Runs queries concurrently over a folder of raw tables, caching results so that each runs only once."""

    spark: SparkSession
    folder: str
    pool: ThreadPoolExecutor
    started: dict[str, Future] = field(default_factory=dict)

    def start(self, *names: str) -> None:
        for name in names:
            if name not in self.started:
                self.started[name] = self.pool.submit(self._run, name)

    def result(self, name: str) -> pa.Table:
        self.start(name)
        return self.started[name].result()

    def defined(self, statement: str) -> pa.Table:
        return defined(statement, self.folder)

    def _run(self, name: str) -> pa.Table:
        return to_arrow_table(QUERIES[name](self.spark, self.folder))


@pytest.fixture(scope="session")
def pool():
    with ThreadPoolExecutor(6) as executor:
        yield executor
        executor.shutdown(cancel_futures=True)


@pytest.fixture(scope="session")
def sample(spark, pool) -> FleetQueryRunner:
    return FleetQueryRunner(
        spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), pool
    )


@pytest.fixture(scope="session")
def awkward(slicing_spark, pool, tmp_path_factory) -> FleetQueryRunner:
    return FleetQueryRunner(
        slicing_spark,
        write_fleet(tmp_path_factory.mktemp("awkward"), **generate_edge_case_fleet()),
        pool,
    )


@pytest.fixture(params=["sample", "awkward"])
def fleet(request) -> FleetQueryRunner:
    return request.getfixturevalue(request.param)
