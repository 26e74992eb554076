"""Shared fixtures for the Spark session and test input directories."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from clientlens.session import build_session
from clientlens.settings import CONF_PREFIX
from tests.support.tables import generate_edge_case_rows, write_inputs

FAST_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=400m",
    "-XX:+UseParallelGC",
)

TEST_CONF = {
    "spark.master": "local[*]",
    "spark.driver.memory": "3g",
    "spark.sql.shuffle.partitions": "3",
    "spark.ui.showConsoleProgress": "false",
    # A large UTC offset with daylight saving time exposes any dependence on the session time zone.
    "spark.sql.session.timeZone": "Pacific/Auckland",
    # Skewed keys must be split even when the session is not tuned for skew joins.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    # With a few hundred rows, compiling and explaining a plan takes longer than executing it.
    "spark.driver.extraJavaOptions": " ".join(FAST_JVM_OPTIONS),
    "spark.sql.codegen.wholeStage": "false",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.ui.explainMode": "simple",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    warehouse_conf = {
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse"))
    }
    session = build_session("clientlens tests", TEST_CONF | warehouse_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds the sample tables at the scales sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 2
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root: Path) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward() -> dict[str, list[tuple]]:
    return generate_edge_case_rows(seed=1)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory, awkward: dict) -> str:
    return write_inputs(tmp_path_factory.mktemp("awkward"), awkward)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_inputs(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def set_conf(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override the Spark session configuration for one test."""
    original_values: dict[str, str | None] = {}

    def override_conf(key: str, value: object) -> None:
        original_values.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield override_conf
    for key, value in original_values.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def configure(set_conf: Callable[[str, object], None]) -> Callable[..., None]:
    """Override job settings for one test: ``configure(model_id=1)``."""

    def override_settings(**settings: object) -> None:
        for name, value in settings.items():
            set_conf(CONF_PREFIX + name, value)

    return override_settings


@pytest.fixture
def output(tmp_path: Path, configure: Callable[..., None]) -> Path:
    """Configure and return a fresh output directory shared by all jobs in the test."""
    configure(output=tmp_path / "output")
    return tmp_path / "output"
