"""Exact integer and timestamp arithmetic.

Timestamps are wall-clock values (`timestamp_ntz`). Spark's `date_trunc` and `timestampdiff`
convert them through the session time zone, which shifts values inside a daylight-saving gap; the
functions here avoid that conversion.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    expr,
    hour,
    lit,
    make_dt_interval,
    to_date,
)

MINUTE = 60_000_000
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def int_div(dividend: Column, divisor: Column | int) -> Column:
    """Perform truncating integer division, avoiding the precision loss of a cast to double."""
    return call_function("div", dividend, lit(divisor))


def ceil_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide the count `dividend` by `divisor`, rounding up."""
    return int_div(dividend + divisor - 1, divisor)


def to_epoch_micros(time_col: str) -> Column:
    """Return wall-clock microseconds since the epoch, the unit of `MINUTE`, `HOUR` and `DAY`."""
    return expr(
        f"(`{time_col}` - TIMESTAMP_NTZ '1970-01-01 00:00:00') div INTERVAL '0.000001' SECOND"
    )


def hour_start(time_col: str) -> Column:
    """Truncate `time_col` to the hour."""
    return to_date(time_col).cast("timestamp_ntz") + make_dt_interval(
        hours=hour(time_col)
    )
