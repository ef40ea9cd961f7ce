"""Shared fixtures for the Spark session, test data directories and size limits."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tallypoint.runtime.limits import CONFIG_PREFIX
from tallypoint.runtime.session import build_session
from tests import made_up_tables

# Limits low enough that the synthetic tables are too large for every single-task and broadcast code path.
TINY_LIMITS = {
    "broadcast_rows": 3,
    "inline_coordinates": 0,
    "group_rows": 50,
    "solver_rows": 60,
    "tile_rows": 16,
    "bucket_rows": 30,
    "block_rows": 6,
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Rendering plans and capturing call sites would otherwise dominate the runtime of thousands of tiny jobs.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.ui.retainedExecutions": "10",
        # A large UTC offset with daylight saving exposes date logic that depends on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("tallypoint-tests", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override a Spark session setting for one test."""
    overridden_keys = []

    def set_conf(key, value):
        spark.conf.set(key, str(value))
        overridden_keys.append(key)

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def limits(configure):
    """Lower size limits for one test, so that small inputs exercise the large-scale code paths."""

    def set_limits(**overrides):
        for name, value in overrides.items():
            configure(CONFIG_PREFIX + name, value)

    return set_limits


@pytest.fixture
def many_partitions(configure):
    """Keep even small inputs spread across all shuffle partitions and multiple Arrow batches."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 40)


@pytest.fixture(scope="session")
def sample_data():
    """Return the path to the smallest sample dataset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.001",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory):
    """Write small tables with ties, hot keys, nulls and malformed rows, each split across several files."""
    return made_up_tables.write(
        made_up_tables.generate_edge_case_rows(), tmp_path_factory.mktemp("odd")
    )


@pytest.fixture(scope="session")
def barren_data(tmp_path_factory):
    """Write a dataset with center plans and run requests, but no purchases, points or lines."""
    rows = made_up_tables.generate_edge_case_rows()
    selected_tables = {name: rows[name] for name in ("center_plans", "run_requests")}
    return made_up_tables.write(selected_tables, tmp_path_factory.mktemp("barren"))


@pytest.fixture(scope="session")
def unplanned_data(tmp_path_factory):
    """Write a dataset with pickups, but no centers or sites."""
    return made_up_tables.write(
        {"pickups": made_up_tables.generate_edge_case_rows()["pickups"]},
        tmp_path_factory.mktemp("unplanned"),
    )


@pytest.fixture
def folder(request):
    """Return the data directory selected by the test parameter."""
    return request.getfixturevalue(f"{request.param}_data")


@pytest.fixture(scope="module")
def running_queries(request, spark):
    """Run the queries of a module's selected tests concurrently, since a small query leaves most cores idle."""
    tiny_limits_session = spark.newSession()
    for name, value in TINY_LIMITS.items():
        tiny_limits_session.conf.set(CONFIG_PREFIX + name, str(value))

    def run_query(query, session, path):
        return query(session, path).toArrow()

    pool = ThreadPoolExecutor(max_workers=6)
    futures = {}
    for item in request.session.items:
        if item.module is request.module and "result" in item.fixturenames:
            params = item.callspec.params
            session = (
                tiny_limits_session if item.get_closest_marker("tiny_limits") else spark
            )
            path = request.getfixturevalue(f"{params['folder']}_data")
            futures[item.nodeid] = pool.submit(
                run_query, params["query"], session, path
            )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(request, running_queries, query, folder):
    """Return the result of running the test's ``query`` on its ``folder``, as an Arrow table."""
    return running_queries[request.node.nodeid].result()
