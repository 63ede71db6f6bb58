"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os

import pytest

from duebook import TableStore, build_session
from duebook.plans.windows import MIN_SLICE_ROWS
from tests.books import LedgerBuilder
from tests.odd_books import generate_edge_case_ledger


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # A large UTC offset and DST expose timezone-naive timestamps misread as instants.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test."""
    original_conf = {}

    def set_conf(settings):
        for name, value in settings.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def tiny_slices(configure):
    """Force window slicing on small inputs to simulate a heavily skewed partner."""
    configure({MIN_SLICE_ROWS: "3"})


@pytest.fixture(scope="session")
def data_folder():
    """Return a function mapping a scale factor, such as ``sf0.01``, to its test data directory."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return lambda scale: os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory):
    return generate_edge_case_ledger(seed=1).write(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    return LedgerBuilder().write(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def folder_of(tmp_path_factory):
    """Return a function that writes a ``LedgerBuilder`` to a new directory of Parquet tables."""
    return lambda builder: builder.write(tmp_path_factory.mktemp("books"))


@pytest.fixture
def store_of(spark, tmp_path_factory):
    """Return a factory for stores initialized from the ledger in a directory."""

    def create_store(folder, **options):
        return TableStore(
            spark, str(tmp_path_factory.mktemp("store")), folder, **options
        )

    return create_store
