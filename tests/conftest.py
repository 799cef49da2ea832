import itertools

import pytest

from caregauge.session import build_session
from caregauge.sources.folders import mark_finished
from tests import awkward_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Return a folder with a small version of every input table, populated with edge cases."""
    folder = tmp_path_factory.mktemp("awkward")
    awkward_tables.write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture
def configure(spark):
    """Override the Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def stop_before_commit(monkeypatch):
    """Inject a failure into a module's n-th subsequent write, after its files are written but before the commit."""

    def inject_failure(module: str, n: int) -> None:
        call_counter = itertools.count(1)

        def mark_finished_or_fail(*args) -> None:
            if next(call_counter) == n:
                raise InterruptedError("stopped by the test")
            mark_finished(*args)

        monkeypatch.setattr(f"{module}.mark_finished", mark_finished_or_fail)

    return inject_failure
