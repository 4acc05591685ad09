"""Shared fixtures: a local SparkSession for all tests and the sample data directories."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from aquifold.session import build_session
from aquifold.sources.outputs import Outputs
from tests.hostile_tables import write_edge_case_tables

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # The suite runs thousands of tiny jobs, which are faster without the JVM's optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        # Use a large UTC offset to expose results that incorrectly depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def small(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session", params=["sf0.01", "odd", "hostile"])
def data_dir(request, data_root, tiny, tmp_path_factory) -> str:
    """Parametrise over the sample tables, a copy with extra nulls and duplicates (if present), and a corrupted copy."""
    if request.param == "hostile":
        output_dir = tmp_path_factory.mktemp("hostile")
        write_edge_case_tables(tiny, output_dir)
        return str(output_dir)
    if request.param == "odd" and not (data_root / "odd").exists():
        pytest.skip("there is no copy of the tables with odd rows")
    return str(data_root / request.param)


@pytest.fixture
def outputs(spark, tmp_path) -> Outputs:
    return Outputs.at(spark, str(tmp_path / "outputs"))


@pytest.fixture
def configure(spark):
    """Override Spark configuration for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(name: str, value: str) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@pytest.fixture
def many_slices(configure):
    """Disable AQE coalescing so small shuffles keep eight partitions and groups span partitions as they do at scale."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture
def as_if_large(configure, many_slices, monkeypatch):
    """Lower the size thresholds so that small tables exercise the code paths for large tables."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    limit_overrides = {
        "operators.allocation.CANDIDATES_PER_SLICE": 25,
        "operators.joins.BROADCAST_BYTES": 0,
        "operators.joins.ROWS_PER_SALT": 5,
        "operators.ordering.MAX_BROADCAST_RUNS": 0,
        "operators.ranks.BITS_PER_SCAN": 3,
        "operators.neighbours.MIN_CELL_ROWS": 32,
        "operators.cell_index.MAX_LOOKUPS_PER_SHARD": 50,
        "operators.tallies.MAX_COLLECTED_TASKS": 0,
        "operators.group_kmeans.ROWS_PER_TASK": 12,
        "classifiers.growing.ROWS_PER_TASK": 120,
        "classifiers.voting.MAX_BROADCAST_NODES": 0,
        "bayes.inference.MAX_BROADCAST_ENTRIES": 0,
    }
    for name, value in limit_overrides.items():
        monkeypatch.setattr(f"aquifold.{name}", value)
