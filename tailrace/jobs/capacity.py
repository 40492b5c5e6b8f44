"""Jobs that distribute readings across consumers, and measure and forecast their load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tailrace.functions.positions import ENVELOPE, KEY
from tailrace.jobs.workspace import FIRST_DAY, STEPS, Workspace
from tailrace.operators.exchange import (
    Inboxes,
    assign_balanced_consumers,
    summarise_deliveries,
    with_previous_offset,
)
from tailrace.operators.profiles import (
    estimate_active_keys,
    build_daily_key_sketches,
    estimate_delay_quantiles,
    compute_partition_loads,
)
from tailrace.operators.traffic import forecast_week, build_traffic_report
from tailrace.sources.dataset import Dataset
from tailrace.streaming.rollups import HeavyHitters
from tailrace.streaming.routing import deliver_by_key
from tailrace.streaming.runs import drain

CONSUMERS = 32


def repartition_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route every reading to one of 32 consumers by key, and summarise the deliveries.

    Returns one row per key with its consumer, record count and source partitions.
    """
    workspace = Workspace(spark, data_dir, "repartition_by_key")
    readings_df = workspace.data.rows("reading_log")
    inboxes = Inboxes(workspace.folder / "inboxes", readings_df.schema, CONSUMERS)
    inboxes.write(readings_df, batch_no=0)
    return summarise_deliveries(inboxes.read())


def deliver_in_key_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream readings into 32 inboxes by key, with a restart, and report the delivery order.

    Per-key ordering is preserved within and across fetches. Returns every record with its
    consumer, its sequence number in that inbox, and the offset of the previous record delivered to
    that consumer for the same key and partition.
    """
    workspace = Workspace(spark, data_dir, "deliver_in_key_order")
    fetch_size = workspace.fetch_size_for("reading_log", STEPS)
    options = {"consumers": CONSUMERS, "folder": workspace.folder}
    deliver_by_key(workspace.data, "reading_log", fetch_size, **options, max_fetches=1)
    inboxes = deliver_by_key(workspace.data, "reading_log", fetch_size, **options)
    received_df = inboxes.read_as_received().select(
        *ENVELOPE, "reading_id", "consumer", "delivery_no"
    )
    return with_previous_offset(received_df)


def balance_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance keys across 32 consumers as evenly as hot keys allow, and save the assignment.

    Keys are never split. Hash partitioning alone would colocate other keys with a hot key.
    Returns each key with its record count and consumer.
    """
    workspace = Workspace(spark, data_dir, "balance_keys")
    counts_df = (
        workspace.data.rows("reading_log").groupBy(KEY).agg(count("*").alias("records"))
    )
    key_loads_df = (workspace.folder / "key_loads").save(counts_df)
    return (workspace.folder / "assignment").save(
        assign_balanced_consumers(key_loads_df, CONSUMERS)
    )


def partition_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report partition skew in the readings and the most frequent key in each partition.

    Returns one row per declared partition: record count, distinct key count, the top key with its
    record count, and the load relative to the mean.
    """
    table = Dataset(spark, data_dir).table("reading_log")
    return compute_partition_loads(table.read(), table.structure.partition_count)


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys with at least 1 percent of the streamed readings, using 1,000 counters.

    These hot keys overload a consumer. Returns each with its estimated record count and the exact
    overall total. Estimates undercount by at most a thousandth of that total.
    """
    workspace = Workspace(spark, data_dir, "approx_hot_keys")
    keys_df = workspace.tail_in_steps("reading_log", [KEY])
    heavy_hitters = HeavyHitters(
        workspace.folder / "counters", keys_df.schema, share=0.01, counters=1_000
    )
    drain(keys_df, heavy_hitters.merge, workspace.checkpoint())
    return heavy_hitters.read()


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save daily key sketches, and estimate the distinct keys per day and trailing week.

    Use this to size keyed state for one day or one week of retention. Returns one row per day
    that has readings.
    """
    workspace = Workspace(spark, data_dir, "approx_distinct_keys")
    sketches_df = build_daily_key_sketches(
        workspace.data.rows("reading_log"), "taken_at"
    )
    return estimate_active_keys((workspace.folder / "sketches").save(sketches_df))


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each writer's median and tail latency from event time to arrival time.

    Returns one row per writer with the exact maximum and approximate p50, p95 and p99, in
    microseconds.
    """
    inbound_df = Dataset(spark, data_dir).rows("inbound_readings")
    quantiles = {"p50_micros": 0.5, "p95_micros": 0.95, "p99_micros": 0.99}
    return estimate_delay_quantiles(
        inbound_df, "writer_id", "taken_at", "arrived_at", quantiles
    )


def forecast_partition_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each partition's seasonality on three weeks and forecast hourly load for the fourth.

    Use this to plan parallelism and flush sizes. Returns the predicted and actual reading counts
    per partition and hour.
    """
    readings_df = Dataset(spark, data_dir).rows("reading_log")
    return forecast_week(readings_df, "taken_at", FIRST_DAY, weeks=3)


def detect_load_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag hours in which a partition's volume drops or spikes relative to its seasonal baseline.

    Returns one row per flagged partition and hour: the anomaly type, whether the whole table was
    affected, the actual and expected counts, and a score in standard deviations. Readings with an
    incorrect or missing timestamp are counted in separate rows with their own anomaly types.
    """
    readings_df = Dataset(spark, data_dir).rows("reading_log")
    return build_traffic_report(readings_df, "taken_at")
