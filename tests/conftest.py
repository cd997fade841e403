import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward_bank import write_edge_case_dataset
from tests.support import force_large_table_paths, write_bank_dataset
from tillbook.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        # Skip the optimizing JIT compiler: the suite runs thousands of jobs too short to benefit.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        # A time zone with a half-hour offset and DST exposes any reliance on UTC.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("tillbook tests", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_bank(data_root) -> str:
    """Return the path to a realistic banking dataset with about 60,000 transactions."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_bank(data_root) -> str:
    """Return the path to a realistic banking dataset with about 600,000 transactions."""
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_bank(tmp_path_factory) -> str:
    return write_edge_case_dataset(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_bank(tmp_path_factory) -> str:
    return write_bank_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def bank_of(tmp_path_factory) -> Callable[..., str]:
    """Return a factory that writes rows, keyed by table name, to a new data directory."""
    return lambda **tables: write_bank_dataset(
        tmp_path_factory.mktemp("bank"), **tables
    )


@pytest.fixture
def output_dir(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def as_if_large(spark, monkeypatch) -> Iterator[None]:
    force_large_table_paths(spark, monkeypatch)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
