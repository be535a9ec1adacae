import os
import sys
from pathlib import Path

import pytest

from balancete.schemas import DATA_TABLES, REGISTRY
from balancete.session import build_session
from balancete.sources.warehouse import Warehouse
from tests.awkward import write_edge_case_folder
from tests.builders import registry, write_data_folder

pytest.register_assert_rewrite("tests.helpers")

FAST_STARTUP_JVM_OPTIONS = [
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:+UseParallelGC",
]
if sys.platform == "linux":
    FAST_STARTUP_JVM_OPTIONS.append("-Djdk.lang.Process.launchMechanism=vfork")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # These settings only reduce startup overhead for the many small test queries.
            "spark.driver.extraJavaOptions": " ".join(FAST_STARTUP_JVM_OPTIONS),
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "5000",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """A data folder with a few hundred insurers."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    """A data folder of handwritten edge cases."""
    return write_edge_case_folder(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    """A data folder of empty tables."""
    tables = [(table, []) for table in DATA_TABLES]
    return write_data_folder(tmp_path_factory.mktemp("empty"), tables)


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return Warehouse.scratch(spark)


@pytest.fixture
def registered(spark, warehouse) -> Warehouse:
    """A warehouse whose registry is seeded with insurers 1 and 2."""
    warehouse.append(REGISTRY, registry(spark, {1: "ALFA", 2: "BETA"}))
    return warehouse


@pytest.fixture
def set_conf(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def override_conf(name: str, value: str) -> None:
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def no_broadcast(set_conf):
    """Disable automatic broadcast joins to exercise the shuffle joins used for large tables."""
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
