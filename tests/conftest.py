"""Shared fixtures for the Spark session and test data folders."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from shutterwatch.session import build_session
from tests.awkward_tables import write_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    return build_session("local[*]", settings)


@pytest.fixture(scope="session")
def data_root():
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tiny_dir(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def small_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def medium_dir(data_root):
    return f"{data_root}/sf0.1"


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def tables(spark, tmp_path_factory):
    """Return a factory that writes the given rows to a new data folder, leaving all other tables empty."""
    return lambda **rows_by_table: write_tables(
        tmp_path_factory.mktemp("tables"), **rows_by_table
    )


@pytest.fixture
def out_dir(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def session_settings(spark):
    """Yield a function that overrides session settings, and restore the original values on teardown."""
    original_settings = {}

    def override_settings(overrides):
        for key, value in overrides.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def running_cases():
    """Yield a thread pool and a mapping from each submitted test case to its future."""
    with ThreadPoolExecutor(6) as pool:
        yield pool, {}
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def run_with_other_cases(request, running_cases):
    """Return a runner that calls a function with this case's parameters. Small jobs are mostly idle, so the test's cases run concurrently."""
    pool, futures = running_cases

    def run(func):
        if request.node not in futures:
            cases = [
                case
                for case in request.session.items
                if case.function is request.function
            ]
            futures.update(
                {case: pool.submit(func, **case.callspec.params) for case in cases}
            )
        return futures.pop(request.node).result()

    return run
