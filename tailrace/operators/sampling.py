"""Deterministic key-based sampling that preserves joins across tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, lit

from tailrace.errors import require_positive
from tailrace.functions.keys import key_bucket
from tailrace.functions.positions import KEY


def in_sample(one_in: int) -> Column:
    """Return a predicate that selects about one key in `one_in`, stable across tables and runs."""
    require_positive(one_in=one_in)
    return key_bucket(one_in, "sample") == 0


def count_records_per_key(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per key found in any table, with a record count column for each table."""
    labelled = (
        df.select(KEY, lit(name).alias("_table")) for name, df in tables.items()
    )
    counts = (count_if(col("_table") == name).alias(name) for name in tables)
    return reduce(DataFrame.unionByName, labelled).groupBy(KEY).agg(*counts)
