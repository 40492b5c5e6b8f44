"""Reader state checkpointed as lists of `<partition>_<offset>` strings.

The lists are append-only, so the last entry for a partition takes precedence.
This allows resuming a reader that ran elsewhere without reprocessing any records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat_ws,
    count_if,
    explode,
    greatest,
    lit,
    max_by,
    posexplode,
    sort_array,
    struct,
    substring_index,
    when,
)

from tailrace.functions.arithmetic import int_div
from tailrace.functions.cells import INTEGER_PATTERN, is_full_match
from tailrace.functions.positions import BEGINNING, OFFSET, PARTITION, POSITION
from tailrace.operators.cursors import READER_PARTITION, get_reader_partitions
from tailrace.plans.skew import find_groups
from tailrace.plans.windows import SplitWindow, highest

ENTRY_PATTERN = rf"[0-9]{{1,9}}_{INTEGER_PATTERN}"
IDS_PER_SLICE = 1_000_000


def parse_checkpoint_offsets(checkpoints: DataFrame, group_col: str) -> DataFrame:
    """Return the offset of the last valid entry for each `group_col` value and partition."""
    entries = checkpoints.select(
        group_col, posexplode("entries").alias("place", "entry")
    )
    partition_id = substring_index("entry", "_", 1).try_cast("int")
    offset = substring_index("entry", "_", -1).try_cast("long")
    return (
        entries.filter(is_full_match(col("entry"), ENTRY_PATTERN))
        .groupBy(group_col, partition_id.alias(PARTITION))
        .agg(max_by(offset, "place").alias(OFFSET))
    )


def resolve_cursors(checkpoints: DataFrame, cursors: DataFrame) -> DataFrame:
    """Return the effective cursor entries after a restart, each with its `origin`.

    A reader's latest completed checkpoint overrides the entire caller-supplied cursor, even
    for partitions missing from the checkpoint.
    """
    completed = checkpoints.filter("completed")
    latest = completed.groupBy("reader").agg(
        F.max("checkpoint_id").alias("checkpoint_id")
    )
    restored = parse_checkpoint_offsets(
        completed.join(latest, "checkpoint_id", "left_semi"), "reader"
    )
    supplied = cursors.filter(col(OFFSET).isNotNull()).join(
        latest, "reader", "left_anti"
    )
    return restored.withColumn("origin", lit("checkpoint")).unionByName(
        supplied.withColumn("origin", lit("cursor"))
    )


def get_restart_offsets(
    readers: DataFrame, catalog: DataFrame, checkpoints: DataFrame, cursors: DataFrame
) -> DataFrame:
    """Return each reader's restart offset per declared partition, defaulting to `BEGINNING`."""
    return (
        get_reader_partitions(readers, catalog)
        .join(resolve_cursors(checkpoints, cursors), READER_PARTITION, "left")
        .select("reader", *POSITION, "origin")
        .fillna({OFFSET: BEGINNING, "origin": "default"})
    )


def serialise_cursors(cursors: DataFrame) -> DataFrame:
    """Serialise each reader's cursor as `entries` that `parse_checkpoint_offsets` can parse.

    An entry supports offsets of up to 18 digits. Partitions with longer offsets are omitted and
    listed in `unsaved`: restoring that state would reprocess them from the beginning.
    `cursors` contains only declared partitions, which bounds the size of each list.
    """
    entry = concat_ws("_", *POSITION)
    is_valid = is_full_match(entry, ENTRY_PATTERN)
    saved = sort_array(
        collect_list(when(is_valid, struct(PARTITION, entry.alias("entry"))))
    )
    unsaved = sort_array(collect_list(when(~is_valid, col(PARTITION))))
    return cursors.groupBy("reader").agg(
        saved["entry"].alias("entries"), unsaved.alias("unsaved")
    )


def compute_checkpoint_progress(checkpoints: DataFrame) -> DataFrame:
    """Compare each completed checkpoint with its reader's previous one.

    The `verdict` is `rewound` if any partition's offset decreased, `moving` if any increased,
    and `stalled` otherwise. Only partitions present in both checkpoints are compared.
    """
    completed = checkpoints.filter("completed")
    ids = completed.select("reader", "checkpoint_id")
    checkpoint_id = col("checkpoint_id")
    reader_groups = find_groups(ids, ["reader"])
    window = SplitWindow(
        reader_groups, ["checkpoint_id"], int_div(checkpoint_id, IDS_PER_SLICE)
    )
    pairs = window.running(ids, previous_id=highest(checkpoint_id).before()).dropna(
        subset="previous_id"
    )

    # Look up both checkpoints of a pair in a single join so each list is parsed only once.
    pair_cols = ["checkpoint_id", "reader", "previous_id"]
    endpoints = pairs.withColumn(
        "end_id", explode(array("checkpoint_id", "previous_id"))
    )
    offsets = parse_checkpoint_offsets(
        completed.withColumnRenamed("checkpoint_id", "end_id"), "end_id"
    )
    is_current = col("end_id") == checkpoint_id
    offset = col(OFFSET)
    offset_delta = F.max(when(is_current, offset)) - F.max(when(~is_current, offset))
    verdict = (
        when(col("rewound_partitions") > 0, "rewound")
        .when(col("advanced") > 0, "moving")
        .otherwise("stalled")
    )
    return (
        endpoints.join(offsets, "end_id", "left")
        .groupBy(*pair_cols, PARTITION)
        .agg(offset_delta.alias("move"))
        .groupBy(*pair_cols)
        .agg(
            F.sum(greatest("move", lit(0))).alias("advanced"),
            count_if(col("move") < 0).alias("rewound_partitions"),
        )
        .withColumn("verdict", verdict)
    )
