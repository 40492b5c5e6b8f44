"""Exact decimal aggregation of reading amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def amount_total(amount_col: str = "amount") -> Column:
    """Sum amounts or subtotals as `decimal(28,4)`, returning null if there are no values."""
    return F.sum(amount_col).cast("decimal(28,4)").alias("amount_total")
