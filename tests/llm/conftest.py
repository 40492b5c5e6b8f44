"""Fixtures for the corpus operators."""

from __future__ import annotations

import pytest

from tests.support import FORCE_SKEW_SETTINGS, with_settings

FEW_TASKS = {"spark.sql.shuffle.partitions": "2"}


@pytest.fixture(scope="session")
def small(spark):
    """Return a session with few shuffle partitions, to limit Python tasks on tiny inputs."""
    return with_settings(spark, FEW_TASKS)


@pytest.fixture(scope="session")
def splitting(spark):
    """Return a session like `small` in which a few rows per key trigger skew handling."""
    return with_settings(spark, FEW_TASKS | FORCE_SKEW_SETTINGS)
