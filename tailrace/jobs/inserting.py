"""Jobs that insert batches of rows into keyed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    coalesce,
    expr,
    lit,
)
from pyspark.sql.types import StructType

from tailrace.functions.amounts import amount_total
from tailrace.functions.positions import ENVELOPE, PARTITION
from tailrace.jobs.workspace import (
    READING_PAYLOAD,
    TAIL_CONSUMERS,
    Workspace,
    build_arrival_structure,
)
from tailrace.operators.catalog import offset_range_aggs
from tailrace.operators.inserts import apply_column_lists, insert
from tailrace.operators.repairs import resubmit_quarantine
from tailrace.sources.feed import Feed
from tailrace.sources.structure import Structure
from tailrace.streaming.reader import Reader
from tailrace.streaming.routing import deliver_by_key

EVENT_COLUMNS = ("event_id", "ts", "user_id", "event_type", "value", "props")
EVENTS_CURSOR = {0: 99, 2: 1999}
IN_FIRST_FORTNIGHT = "arrived_at < TIMESTAMP_NTZ '2025-03-17 00:00:00'"


def insert_then_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert `events` keyed by user, then tail the table from a saved cursor.

    This is the minimal end-to-end job. Offsets are assigned by sorting on the event columns, and
    events without a user are quarantined. Returns the delivered records, which are routed by key.
    """
    workspace = Workspace(spark, data_dir, "insert_then_tail")
    events_df = workspace.data.rows("events").select(*EVENT_COLUMNS)
    table = workspace.store.declare(
        "events", Structure(events_df.schema, "user_id", 4, "modulo")
    )
    insert(table, events_df, order_by=EVENT_COLUMNS)
    inboxes = deliver_by_key(
        workspace.store,
        "events",
        workspace.fetch_size,
        EVENTS_CURSOR,
        consumers=TAIL_CONSUMERS,
        folder=workspace.folder,
    )
    return inboxes.read().drop("consumer")


def batch_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load `lineitem` in a single insert, then retry it to show that the insert is idempotent.

    Returns the table contents: every input row exactly once, with its key and position.
    """
    workspace = Workspace(spark, data_dir, "batch_insert")
    lineitem_df = workspace.data.rows("lineitem")
    table = workspace.store.declare(
        "lineitem", Structure(lineitem_df.schema, "l_orderkey", 8)
    )
    insert(table, lineitem_df, writer="initial-load")
    insert(table, lineitem_df, writer="initial-load")
    return table.read()


def assign_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append inbound readings to a copy of `reading_log` in two-week batches, in arrival order.

    An `arrival_id` column is added to the copy to trace each new position to its input row.
    """
    workspace = Workspace(spark, data_dir, "assign_positions")
    table = workspace.copy_of("reading_log")
    table.add_columns(StructType.fromDDL("arrival_id bigint"))
    inbound_df = workspace.data.rows("inbound_readings")
    in_first_batch = expr(IN_FIRST_FORTNIGHT)
    first_receipt = insert(
        table, inbound_df.filter(in_first_batch), order_by=["arrived_at", "arrival_id"]
    )
    second_receipt = insert(
        table, inbound_df.filter(~in_first_batch), order_by=["arrived_at", "arrival_id"]
    )
    return (
        table.read()
        .filter(first_receipt.covers() | second_receipt.covers())
        .select(*ENVELOPE, "arrival_id")
    )


def insert_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert only the columns listed by each row's writer, rejecting invalid column lists.

    Unlisted columns are stored as null. Rows from rejected or unknown writers, and rows without a
    key, are quarantined with the reason. Returns the stored payloads.
    """
    workspace = Workspace(spark, data_dir, "insert_columns")
    table = workspace.store.declare(
        "readings", build_arrival_structure(*READING_PAYLOAD)
    )
    inbound_df = workspace.data.rows("inbound_readings")
    writers_df = workspace.data.rows("writers")
    insert(table, apply_column_lists(inbound_df, writers_df, table.structure))
    return table.read().select(*READING_PAYLOAD)


def replay_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load inbound readings, correct the invalid column lists, and replay the rejected rows.

    A corrected list contains the key and every declared column from the original list. Rows from
    unknown writers and rows without a key stay in quarantine. Returns the recovered payloads.
    """
    workspace = Workspace(spark, data_dir, "replay_quarantine")
    structure = build_arrival_structure(*READING_PAYLOAD)
    table = workspace.store.declare("readings", structure)
    writers_df = workspace.data.rows("writers")
    insert(
        table,
        apply_column_lists(
            workspace.data.rows("inbound_readings"), writers_df, structure
        ),
    )

    columns_with_key = array_append(
        coalesce("insert_columns", array()), structure.key_column
    )
    valid_columns = array_intersect(columns_with_key, lit(structure.columns.names))
    writers_df = writers_df.withColumn("insert_columns", valid_columns)
    receipt = resubmit_quarantine(
        table, lambda df: apply_column_lists(df, writers_df, structure)
    )
    return table.read().filter(receipt.covers()).select(*READING_PAYLOAD)


def add_partitions_on_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale a table from 8 to 16 partitions between two loads, running a reader after each.

    The restarted reader resumes the existing partitions and discovers the new ones automatically.
    Returns a delivery summary per run and partition.
    """
    workspace = Workspace(spark, data_dir, "add_partitions_on_restart")
    table = workspace.store.declare(
        "arrivals", build_arrival_structure(partition_count=8, placement="modulo")
    )
    inbound_df = workspace.data.rows("inbound_readings")
    in_first_batch = expr(IN_FIRST_FORTNIGHT)

    def run_reader(run_no: int) -> DataFrame:
        reader = Reader(
            workspace.store,
            "arrivals",
            workspace.fetch_size,
            workspace.checkpoint(),
            columns=["amount"],
        )
        feed = Feed(workspace.folder / f"run-{run_no}", reader.schema)
        reader.drain(feed.write)
        return feed.read().withColumn("run_no", lit(run_no))

    insert(table, inbound_df.filter(in_first_batch))
    first_run_df = run_reader(1)
    table.add_partitions(16)
    insert(table, inbound_df.filter(~in_first_batch))
    deliveries_df = first_run_df.unionByName(run_reader(2))
    return deliveries_df.groupBy("run_no", PARTITION).agg(
        *offset_range_aggs(), amount_total()
    )
