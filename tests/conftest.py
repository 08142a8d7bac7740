from contextlib import contextmanager
from functools import cache
from itertools import count

import pytest

from samplegate.session import build_session
from samplegate.sources.tables import Tables
from tests.builders import get_sample_folder, write_collection
from tests.messy import generate_messy_tables


def pytest_addoption(parser):
    parser.addoption(
        "--collections",
        default="sf0.01,odd,messy-1",
        help="what to compare the queries on: folders under TEST_DATA_DIR, 'empty', or generated 'messy-SEED'",
    )


def pytest_generate_tests(metafunc):
    if "collection_name" in metafunc.fixturenames:
        metafunc.parametrize(
            "collection_name", metafunc.config.getoption("collections").split(",")
        )


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}
    )
    session.sparkContext.setLogLevel("ERROR")
    # Use an unusual time zone to check that results do not depend on the session time zone.
    session.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    return session


@pytest.fixture(scope="session")
def folder_of(spark, tmp_path_factory):
    """Return a function that resolves a collection name (a sample, ``empty`` or ``messy-SEED``) to its folder."""

    @cache
    def resolve_folder(name):
        kind, _, seed = name.partition("-")
        if kind not in ("empty", "messy"):
            return get_sample_folder(name)
        tables = (
            generate_messy_tables(int(seed))
            if kind == "messy"
            else {"vocabularies": []}
        )
        return write_collection(tmp_path_factory.mktemp(name), **tables)

    return resolve_folder


@pytest.fixture(scope="session")
def messy(spark, folder_of):
    return Tables(spark, folder_of("messy-1"))


@pytest.fixture
def collection(folder_of, collection_name):
    return folder_of(collection_name)


@pytest.fixture
def make_tables(spark, tmp_path):
    """Return a factory that writes the given rows to a new collection and returns its ``Tables``."""
    counter = count()
    return lambda **rows: Tables(
        spark, write_collection(tmp_path / f"collection-{next(counter)}", **rows)
    )


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def settings(spark):
    """Return a function that overrides Spark session config for the duration of the test."""
    original_conf = {}

    def override_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_partitions(settings):
    """Disable AQE partition coalescing so that groups span several tasks even on small data."""
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture
def fail_in(monkeypatch):
    """Return a context manager that makes the named function abort the job, simulating a node failure."""

    def raise_interrupted(*args, **kwargs):
        raise InterruptedError

    @contextmanager
    def inject_failure(function_name):
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(function_name, raise_interrupted)
            yield

    return inject_failure
