"""Shared fixtures for the Spark session, fault injection and test data directories."""

import os
import threading

import pytest

from stargauge.files import Location
from stargauge.session import build_session
from stargauge.workspace import scratch_scope
from tests.awkward import generate_edge_case_tables, write_tables
from tests.building import SimulatedCrash
from tests.tastes import generate_preference_tables

_CONFIG = {
    "spark.sql.shuffle.partitions": "8",
    # A time zone with daylight saving time exposes results that depend on the session time zone.
    "spark.sql.session.timeZone": "America/Los_Angeles",
    # Some tests drop shuffle output far more often than a real cluster would.
    "spark.stage.maxConsecutiveAttempts": "100",
    # On tiny tables, runtime is dominated by zeroing large memory pages and compiling generated code.
    "spark.buffer.pageSize": "1m",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.driver.memory": "2g",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {**_CONFIG, "spark.checkpoint.dir": tmp_path_factory.mktemp("shared").as_uri()},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(autouse=True)
def scratch():
    with scratch_scope():
        yield


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    original_conf = {}

    def set_conf(settings):
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@pytest.fixture
def cut_power(monkeypatch):
    """Inject a single crash after data is written under the given directory but before its completion marker."""
    write_marker = Location.write_empty
    pending_crash_dirs = []

    def failing_write(location):
        if pending_crash_dirs and f"/{pending_crash_dirs[0]}/" in location.path:
            raise SimulatedCrash(pending_crash_dirs.pop())
        write_marker(location)

    monkeypatch.setattr(Location, "write_empty", failing_write)
    return pending_crash_dirs.append


@pytest.fixture
def unreliable_executor(spark):
    """Simulate repeated executor loss by unregistering all shuffle output at increasing intervals."""
    map_output_tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    stop_event = threading.Event()

    def drop_shuffle_outputs():
        interval = 0.2
        while not stop_event.wait(interval):
            map_output_tracker.removeOutputsOnExecutor(
                spark.conf.get("spark.executor.id")
            )
            interval *= 1.1

    fault_injector = threading.Thread(target=drop_shuffle_outputs)
    fault_injector.start()
    yield
    stop_event.set()
    fault_injector.join()


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def tasteful_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("tasteful"), **generate_preference_tables()
    )
