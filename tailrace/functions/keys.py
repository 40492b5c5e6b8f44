"""Bucketing expressions that assign a key to a partition or consumer."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, pmod, xxhash64

from tailrace.functions.positions import KEY


def key_bucket(num_buckets: int, salt: str | None = None) -> Column:
    """Hash the exact key string to a deterministic bucket from 0 to `num_buckets` - 1.

    Each `salt` gives a different hash, so that, for example, sampling is not correlated with
    hash partitioning.
    """
    salt_cols = [lit(salt)] if salt else []
    return pmod(xxhash64(*salt_cols, KEY), lit(num_buckets)).cast("int")


def modulo_bucket(column: str, num_buckets: int) -> Column:
    """Return an integer column modulo `num_buckets`; the result is never negative."""
    return pmod(col(column), lit(num_buckets)).cast("int")
