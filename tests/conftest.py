"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from tailrace import Folder, Store
from tailrace.session import get_local_session
from tests import datasets
from tests.support import NOTES_STRUCTURE, FORCE_SKEW_SETTINGS, with_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A session in a time zone with daylight saving, which must not affect wall-clock times."""
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        # On tiny inputs, the JVM's optimizing compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = get_local_session(settings=settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def skewed(spark):
    """A session that triggers skew handling on just a few rows and disables auto-broadcast."""
    return with_settings(spark, FORCE_SKEW_SETTINGS)


@pytest.fixture(scope="session", params=["spark", "skewed"])
def either(request):
    """Runs a test with both the default and the skew-handling query plans."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> Path:
    return datasets.write(datasets.awkward(), tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> Path:
    return datasets.write(
        {"store_tables": datasets.CATALOG}, tmp_path_factory.mktemp("empty")
    )


@pytest.fixture
def folder(spark, tmp_path) -> Folder:
    return Folder(spark, tmp_path)


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, tmp_path / "tables")


@pytest.fixture
def notes(store):
    """An empty table with three partitions, partitioned by `id` modulo 3."""
    return store.declare("notes", NOTES_STRUCTURE)
