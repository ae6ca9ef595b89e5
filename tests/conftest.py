"""Shared pytest fixtures for Spark sessions and test tables."""

import os
from pathlib import Path

import pytest

from recordloom.session import build_session
from tests.tables import append_to_table


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        # Use a time zone with DST to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
        # Test queries are too short to benefit from the optimising (C2) JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.ui.explainMode": "simple",
        # Disable checksums and _SUCCESS markers, which would make up most of the small files written.
        "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def unbroadcast(spark):
    """Return a Spark session with automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny(data_dir) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture
def source(tmp_path):
    """Return a helper that appends a file per `table=rows` argument and returns the source directory."""

    def append_rows(**tables: list[dict]) -> str:
        for table_name, rows in tables.items():
            append_to_table(tmp_path / "source", table_name, rows)
        return str(tmp_path / "source")

    return append_rows


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")
