"""Shared fixtures for the Spark session and source directories."""

import os
from collections.abc import Callable, Iterator
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from daymark.session import build_session
from daymark.sources.tables import read_table, get_schema_ddl
from tests import awkward_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Yield a session that rejects implicit cross joins and uses a time zone far from UTC to expose time zone bugs."""
    conf = {
        "spark.driver.memory": "6g",
        # Tests run many small queries once each, so the optimizing JIT compiler is not worth its overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.crossJoin.enabled": "false",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def settings(spark) -> Iterator[Callable[[dict], None]]:
    """Yield a function that overrides the Spark configuration for one test."""
    original_conf = {}

    def override_conf(overrides: dict) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the directory of realistic sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Return a directory of small edge-case tables with many nulls, ties, boundary values and key collisions."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **awkward_tables.generate_tables(seed=1)
    )


@pytest.fixture(params=["sample", "awkward"])
def source(request) -> str:
    """Parametrize a test over the sample and edge-case source directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def make_source(tmp_path) -> Callable[..., str]:
    """Return a factory that writes rows, keyed by table name, to a new source directory."""
    source_ids = count()
    return lambda **tables: write_tables(
        tmp_path / f"source-{next(source_ids)}", **tables
    )


@pytest.fixture
def make_table(spark, make_source) -> Callable[..., DataFrame]:
    """Return a factory that builds one input table from rows."""
    return lambda name, rows: read_table(spark, make_source(**{name: rows}), name)


@pytest.fixture
def output(tmp_path) -> str:
    """Return a fresh output directory path."""
    return str(tmp_path / "output")


@pytest.fixture
def feed(spark, output) -> Callable[..., None]:
    """Return a function that appends rows to a streaming job's input and restarts the job from its checkpoint."""

    def append_and_run(table, job_factory, df):
        df.write.mode("append").parquet(f"{output}/arrived")
        job = job_factory(
            spark.readStream.schema(get_schema_ddl(table)).parquet(f"{output}/arrived"),
            output,
        )
        job.start(f"{output}/checkpoint", availableNow=True).awaitTermination()

    return append_and_run
