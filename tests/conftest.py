import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import hypothesis
import pytest

from chartroom.session import build_session
from chartroom.sources import workspace
from tests import awkward
from tests.support import write_tables

# Disable timing checks: property tests share the machine with Spark, so per-example timings are unreliable.
hypothesis.settings.register_profile(
    "untimed", deadline=None, suppress_health_check=[hypothesis.HealthCheck.too_slow]
)
hypothesis.settings.load_profile("untimed")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "4",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use a large UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("chartroom-tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory containing the generated sample tables."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    """Write a few handcrafted, schema-valid edge-case rows per table and return the directory."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.TABLES)


@pytest.fixture(scope="session", params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def small_partitions(monkeypatch):
    """Force small tables to use the partitioned layout of large tables and return the partition count."""
    monkeypatch.setattr(workspace, "PARTITION_BYTES", 1)
    monkeypatch.setattr(workspace, "MAX_PARTITIONS", 16)
    return 16


@pytest.fixture(scope="module")
def in_background(spark, request):
    """Yield a function that submits ``func(job)`` for each job in the module's selected tests and returns the futures.

    Query planning dominates the runtime of small jobs, so running them concurrently speeds up the suite considerably.
    """
    tests = [
        item
        for item in request.session.items
        if item.module is request.module and hasattr(item, "callspec")
    ]
    jobs = dict.fromkeys(
        test.callspec.params["job"] for test in tests if "job" in test.callspec.params
    )
    pool = ThreadPoolExecutor(4)
    yield lambda func: {job: pool.submit(func, job) for job in jobs}
    pool.shutdown(cancel_futures=True)
