import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from tests.awkward_data import generate_edge_case_tables
from tests.builders import LARGE_DATA_CONF, TableArchive, session_settings
from tests.comparison import assert_same_rows, rows
from txwatch.plans.catalog import JOBS
from txwatch.session import build_session
from txwatch.storage.warehouse import Warehouse
from txwatch.streaming.runner import QUICK_LOCAL_CHECKPOINTS

# The suite runs thousands of tiny queries, which finish faster without the C2 JIT compiler.
_FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m"


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": _FAST_STARTUP_JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            **QUICK_LOCAL_CHECKPOINTS,
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_data() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def sample_data() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory) -> TableArchive:
    """Provide a shared archive with nulls, ties, duplicates and hot keys. Do not append to it."""
    archive = TableArchive(spark, str(tmp_path_factory.mktemp("awkward")))
    for table_name, records in generate_edge_case_tables(seed=1).items():
        archive.add(table_name, *records)
    return archive


@pytest.fixture
def tables(spark, tmp_path) -> TableArchive:
    """Provide an archive whose tables are initially empty."""
    return TableArchive(spark, str(tmp_path / "data"))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    with session_settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture
def expect(spark, tables) -> Callable[..., None]:
    """Provide a helper that asserts a job's exact output on `tables`, in all or given `columns`."""

    def assert_job_output(
        job: str, *expected: tuple, columns: str = "", **options
    ) -> None:
        result_df = JOBS[job](spark, tables.folder, **options)
        assert_same_rows(rows(result_df, *columns.split()), expected)

    return assert_job_output
