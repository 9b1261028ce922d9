import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from playhead.catalog import REPEATABLE_JOBS
from playhead.plans.sql import get_job_sql
from playhead.runtime import session_builder
from playhead.sources.warehouse import Warehouse
from tests.awkward_tables import write_edge_case_tables
from tests.builders import write_landed_tables
from tests.comparison import assert_matches_sql, collect_rows


def runs_a_whole_job(item):
    return item.originalname == "test_job"


def pytest_collection_modifyitems(items):
    """Order end-to-end job tests last, so that their jobs run in the background during the other tests."""
    items.sort(key=runs_a_whole_job)


@pytest.fixture(scope="session")
def spark():
    session = (
        session_builder("playhead tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        # Test jobs are too short to benefit from the optimizing JIT compiler.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        # A time zone with daylight saving exposes any result that depends on the session time zone.
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.sources.parallelPartitionDiscovery.threshold", "1000")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.log.level", "OFF")
        .getOrCreate()
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_tables():
    """Return a function that maps a scale factor such as ``"0.01"`` to the path of its sample tables."""
    return lambda scale: f"{os.environ['TEST_DATA_DIR']}/sf{scale}"


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return write_landed_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", autouse=True)
def job_runs(request, spark, sample_tables, awkward_tables, empty_tables):
    """Submit the selected end-to-end job checks to a thread pool up front, since one small job leaves most cores idle."""

    def check_job(job: str, tables: str) -> None:
        data_dir = {"awkward": awkward_tables, "empty": empty_tables}.get(
            tables
        ) or sample_tables("0.001")
        result = REPEATABLE_JOBS[job](spark.newSession(), data_dir)
        if sql := get_job_sql(job):
            assert_matches_sql(result, sql, data_dir)
        else:
            rows = collect_rows(result)
            assert len(set(rows)) == len(rows) and not (rows and tables == "empty")

    cases = [
        item.callspec.params for item in request.session.items if runs_a_whole_job(item)
    ]
    pool = ThreadPoolExecutor(max_workers=3)
    yield {
        (case["job"], case["tables"]): pool.submit(check_job, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "work")
