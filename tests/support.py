"""Test helpers for building inputs and inspecting results."""

from __future__ import annotations

import contextlib
import io
import math
import time
from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tailrace import Structure
from tailrace.session import HOT_GROUP_SETTING
from tailrace.sources import turns

FORCE_SKEW_SETTINGS = {
    HOT_GROUP_SETTING: "5",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

NOTE_COLUMNS = StructType().add("seq", "long").add("id", "long").add("note", "string")
NOTES_STRUCTURE = Structure(NOTE_COLUMNS, "id", 3, "modulo")
SAMPLE_NOTES = [(0, 3, "a"), (1, 1, "b"), (2, 3, "c"), (3, 6, None), (4, -2, "数据")]
POSITION_SCHEMA = "partition_code int, record_offset bigint"


def with_settings(spark: SparkSession, settings: dict[str, str]) -> SparkSession:
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(name, value)
    return session


def make_arrow_table(rows: Iterable[tuple], schema: StructType | str) -> pa.Table:
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_notes_df(spark: SparkSession, seqs: Iterable[int]) -> DataFrame:
    """Create one row per sequence number, cycling through five IDs."""
    return make_df(spark, [(seq, seq % 5, f"note {seq}") for seq in seqs], NOTE_COLUMNS)


def values(rows: DataFrame, column: str) -> list:
    return sorted(row[0] for row in rows.select(column).collect())


def bag(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Return the rows as a multiset, normalized so Spark and DuckDB values compare equal."""
    return Counter(
        map(_normalize_value, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def plan(rows: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        rows.explain("formatted")
    return stdout.getvalue()


def assert_valid_partitions_and_offsets(records: Iterable) -> None:
    """Assert that equal keys share a partition and per-partition offsets are contiguous from 0."""
    offsets, partition_by_key = {}, {}
    for record in records:
        offsets.setdefault(record.partition_code, []).append(record.record_offset)
        assert (
            partition_by_key.setdefault(record.record_key, record.partition_code)
            == record.partition_code
        )
    for partition_offsets in offsets.values():
        assert sorted(partition_offsets) == list(range(len(partition_offsets)))


def inject_before_next_commit(table, monkeypatch, action):
    """Run `action` just before the table handle's next commit, without waiting on other writers."""
    original_commit = table.commit

    def patched_commit(*args, **kwargs):
        monkeypatch.undo()
        monkeypatch.setattr(turns, "LAPSE_SECONDS", 0)
        action()
        return original_commit(*args, **kwargs)

    monkeypatch.setattr(table, "commit", patched_commit)


def capture_return_values(target: object, name: str, monkeypatch) -> list:
    """Spy on a function and return a list that collects its return values."""
    original, results = getattr(target, name), []

    def spy(*args, **kwargs):
        results.append(result := original(*args, **kwargs))
        return result

    monkeypatch.setattr(target, name, spy)
    return results


@contextlib.contextmanager
def rows_scanned(spark: SparkSession, column: str) -> Iterator[list[int]]:
    """Yield a list, filled on exit with the output row count of each Parquet scan of `column`."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    counts = []
    as_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava

    def get_execution_ids() -> set[int]:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        return {
            execution.executionId()
            for execution in as_java(status_store.executionsList())
        }

    previous_ids = get_execution_ids()
    yield counts
    for execution_id in get_execution_ids() - previous_ids:
        entries = as_java(status_store.executionMetrics(execution_id)).entrySet()
        metric_values = {entry.getKey(): entry.getValue() for entry in entries}
        for node in as_java(status_store.planGraph(execution_id).allNodes()):
            if node.name().startswith("Scan parquet") and f"{column}#" in node.desc():
                for metric in as_java(node.metrics()):
                    if metric.name() == "number of output rows":
                        counts.append(
                            int(
                                metric_values.get(metric.accumulatorId(), "0").replace(
                                    ",", ""
                                )
                            )
                        )


def wait_for(condition: Callable[[], object], timeout_seconds: float = 60) -> None:
    deadline = time.monotonic() + timeout_seconds
    while not condition():
        assert time.monotonic() < deadline, "gave up waiting"
        time.sleep(0.05)


class RecordingConsumer:
    """A consumer that records each batch and optionally raises on batch `fail_at`."""

    def __init__(self, fail_at: int | None = None):
        self.batches: dict[int, list] = {}
        self._fail_at = fail_at

    def __call__(self, rows: DataFrame, batch_no: int) -> None:
        assert batch_no not in self.batches
        self.batches[batch_no] = rows.collect()
        if batch_no == self._fail_at:
            raise RuntimeError("the consumer failed")

    def seqs(self) -> list[int]:
        return sorted(row.seq for rows in self.batches.values() for row in rows)


def _normalize_value(value: object) -> object:
    match value:
        case float():
            return "NaN" if math.isnan(value) else f"{value:.12g}"
        case dict():
            return _normalize_value(list(value.values()))
        case list() | tuple():
            return tuple(map(_normalize_value, value))
        case bytearray():
            return bytes(value)
    return value
