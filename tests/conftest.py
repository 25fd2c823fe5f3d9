"""Shared fixtures for the Spark session and test datasets."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from snapfold.operators import running
from snapfold.sources.tables import Tables
from tests import odd_data

_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A local Spark session that retries failed tasks, as a cluster would."""
    session = (
        SparkSession.builder.master("local[*,2]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.log.level", "OFF")
        .config("spark.driver.memory", "4g")
        # Test jobs are too short to benefit from the JVM's optimizing JIT compiler.
        .config("spark.driver.extraJavaOptions", _JVM_OPTIONS)
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_root() -> Path:
    """The root directory of the sample tables for all scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(sample_root) -> str:
    """A directory of sample tables large enough for accuracy tests."""
    return str(sample_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_rows() -> dict[str, list[dict]]:
    """Edge-case rows by table name, covering nulls, duplicates, ties and corrupt values."""
    return odd_data.make_tables(seed=1)


@pytest.fixture(scope="session")
def odd_accounts(odd_rows) -> list[dict]:
    """The edge-case journal rows with a non-null id."""
    return [row for row in odd_rows["registers"] if row["id"] is not None]


@pytest.fixture(scope="session")
def known_plans(odd_rows) -> set[str]:
    """The plan names in the edge-case plan dimension."""
    return {plan["subscription"] for plan in odd_rows["subscriptions"]}


@pytest.fixture(scope="session")
def odd_dir(odd_rows, tmp_path_factory) -> str:
    """The edge-case rows as a directory of Parquet tables."""
    return odd_data.write_tables(odd_rows, tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def odd_tables(spark, odd_dir) -> Tables:
    """The edge-case rows as DataFrames."""
    return Tables(spark, odd_dir)


@pytest.fixture
def tiny_slices(monkeypatch):
    """Lower the hot-key threshold to a few dozen rows so small tables exercise skew handling."""
    monkeypatch.setattr(running, "SLICE_ROWS", 12)


@pytest.fixture
def configure(spark):
    """Override session config values for the duration of one test."""
    original_conf = {}

    def set_conf(name: str, value) -> None:
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)
