"""Aggregate views over updatable rows, maintained incrementally from signed changes.

A `KeyedState` emits a changelog for each batch: a retraction (`SIGN` -1) of each affected row's old
value and an insertion (+1) of its new value. `SignedTotals` sums these, so a view retracts a row's
old contribution without a full recomputation. Each batch must be merged into the view before the
state, so that a replay either still sees the old state or is skipped by the view.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, to_date, when
from pyspark.sql.types import StructType

from tailrace.functions.amounts import amount_total
from tailrace.functions.positions import KEY, OFFSET, PARTITION
from tailrace.operators.versions import is_deleted
from tailrace.plans.skew import bloom_prefilter
from tailrace.sources.feed import Feed
from tailrace.sources.folders import Folder
from tailrace.streaming.results import ResultTable

SIGN = "sign"
_MEASURES = "readings bigint, amounts bigint, amount_total decimal(28,4)"


class KeyedState(ResultTable):
    """A result table with one row for each value of `KEYS`."""

    KEYS: Sequence[str]

    def changes(self, records: DataFrame) -> DataFrame:
        """Return the retractions and insertions that merging `records` would produce."""
        summary = self.summarise(records)
        existing = bloom_prefilter(self.read_stored(), summary, self.KEYS)
        before = self.finish(self.combine(existing))
        after = self.finish(self.combine(existing.unionByName(summary)))
        signed = before.withColumn(SIGN, lit(-1)).unionByName(
            after.withColumn(SIGN, lit(1))
        )
        return (
            signed.groupBy(*after.columns)
            .agg(F.sum(SIGN).alias(SIGN))
            .filter(col(SIGN) != 0)
        )


class SignedTotals(ResultTable):
    """Per-group `devices`, `readings` and `amount_total`, aggregated from signed device changes.

    Args:
        group_ddl: The grouping columns and their types, as a DDL string.
    """

    def __init__(self, folder: Folder, group_ddl: str):
        super().__init__(
            folder, StructType.fromDDL(f"{group_ddl}, {_MEASURES}, {SIGN} bigint")
        )
        self._group = StructType.fromDDL(group_ddl).names

    def summarise(self, records: DataFrame) -> DataFrame:
        measures = (
            f"if({SIGN} > 0, {m}, -{m}) AS {m}"
            for m in ("readings", "amounts", "amount_total")
        )
        return records.selectExpr(*self._group, f"{SIGN} AS devices", *measures)

    def combine(self, summaries: DataFrame) -> DataFrame:
        totals = summaries.groupBy(*self._group).agg(
            F.sum("devices").alias("devices"), *_sum_measures()
        )
        return totals.filter(
            "devices != 0 OR readings != 0 OR amounts != 0 OR amount_total != 0"
        )

    def finish(self, summary: DataFrame) -> DataFrame:
        total = when(col("amounts") > 0, col("amount_total")).alias("amount_total")
        return summary.select(*self._group, "devices", "readings", total)


class SiteView:
    """Totals of active devices and all their readings by current site, from two tailed tables."""

    def __init__(self, folder: Folder, source_schema: StructType):
        self._devices = _DeviceState(folder / "devices", source_schema)
        self._sites = SignedTotals(folder / "sites", "site string")

    @staticmethod
    def interleave(versions: DataFrame, readings: DataFrame) -> DataFrame:
        """Union device versions and readings into the single stream that `write` expects."""
        version = struct(
            OFFSET, PARTITION, "site", is_deleted("retired").alias("retired")
        )
        return versions.select(KEY, version.alias("version")).unionByName(
            readings.select(KEY, "amount"), allowMissingColumns=True
        )

    def write(self, rows: DataFrame, batch_no: int) -> None:
        """Apply a micro-batch from either or both tables. Replaying a batch is a no-op."""
        self._sites.merge(self._devices.changes(rows), batch_no)
        self._devices.merge(rows, batch_no)

    def read(self) -> DataFrame:
        """Return one row per site that has active devices."""
        return self._sites.read()


class CurrentReadings:
    """Maintains the latest arrival of each device reading, with a change feed in `changes`."""

    COLUMNS = (
        "device_id",
        "reading_id",
        "arrived_at",
        "arrival_id",
        "taken_at",
        "amount",
    )
    _CHANGE = f"device_id long, reading_id long, on_day date, amount decimal(18,4), {SIGN} long"

    def __init__(self, folder: Folder, source_schema: StructType):
        self._rows = _LatestArrivals(folder / "rows", source_schema)
        self.changes = Feed(folder / "changes", StructType.fromDDL(self._CHANGE))

    def write(self, arrivals: DataFrame, batch_no: int) -> None:
        """Apply a micro-batch. Replaying a batch is a no-op."""
        self.changes.write(self._rows.changes(arrivals), batch_no)
        self._rows.merge(arrivals, batch_no)


class DailySiteReport:
    """Reading count, device count and total amount of the current readings per day and site.

    Args:
        sites: Lookup table with at most one `site` per `device_id`.
    """

    def __init__(self, folder: Folder, source_schema: StructType, sites: DataFrame):
        self._device_days = _DailyDeviceTotals(folder / "device_days", source_schema)
        self._report = SignedTotals(folder / "report", "on_day date, site string")
        self._sites = sites

    def write(self, changes: DataFrame, batch_no: int) -> None:
        """Apply a micro-batch of `CurrentReadings` changes, which may arrive in any order."""
        daily_changes = self._device_days.changes(changes)
        self._report.merge(
            daily_changes.join(self._sites, "device_id", "left"), batch_no
        )
        self._device_days.merge(changes, batch_no)

    def read(self) -> DataFrame:
        """Return one row per day and site that has current readings."""
        return self._report.read()


class _DeviceState(KeyedState):
    KEYS = (KEY,)

    def summarise(self, records: DataFrame) -> DataFrame:
        return records.selectExpr(
            KEY,
            "version",
            "int(version IS NULL) AS readings",
            "int(amount IS NOT NULL) AS amounts",
            "amount AS amount_total",
        )

    def combine(self, summaries: DataFrame) -> DataFrame:
        return summaries.groupBy(KEY).agg(
            F.max("version").alias("version"), *_sum_measures()
        )

    def finish(self, summary: DataFrame) -> DataFrame:
        active = summary.filter("NOT version.retired")
        return active.withColumn("site", col("version.site")).drop("version")


class _LatestArrivals(KeyedState):
    KEYS = ("device_id", "reading_id")

    def summarise(self, records: DataFrame) -> DataFrame:
        reading_date = to_date("taken_at").alias("on_day")
        arrival = struct("arrived_at", "arrival_id", reading_date, "amount")
        return records.select(*self.KEYS, arrival.alias("arrival"))

    def combine(self, summaries: DataFrame) -> DataFrame:
        return summaries.groupBy(*self.KEYS).agg(F.max("arrival").alias("arrival"))

    def finish(self, summary: DataFrame) -> DataFrame:
        return summary.select(*self.KEYS, "arrival.on_day", "arrival.amount")


class _DailyDeviceTotals(KeyedState):
    KEYS = ("device_id", "on_day")

    def summarise(self, records: DataFrame) -> DataFrame:
        return records.selectExpr(
            *self.KEYS,
            f"{SIGN} AS readings",
            f"if(amount IS NULL, 0, {SIGN}) AS amounts",
            f"if({SIGN} > 0, amount, -amount) AS amount_total",
        )

    def combine(self, summaries: DataFrame) -> DataFrame:
        return summaries.groupBy(*self.KEYS).agg(*_sum_measures())

    def finish(self, summary: DataFrame) -> DataFrame:
        return summary.filter("readings > 0")


def _sum_measures() -> list[Column]:
    counts = (F.sum(name).alias(name) for name in ("readings", "amounts"))
    return [*counts, amount_total("amount_total")]
