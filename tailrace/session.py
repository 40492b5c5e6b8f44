"""Spark session helpers for configuration, shared storage, caching and concurrent actions."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
HOT_GROUP_SETTING = "spark.tailrace.hotGroupRows"
BROADCAST_SETTING = "spark.tailrace.broadcastRows"
BATCH_BYTES_SETTING = "spark.tailrace.batchBytesPerCore"

# Streams run many short Spark jobs, so per-job overhead dominates in local mode.
LOCAL_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # With isolation, every stream gets its own class loader and recompiles all generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column expression takes several JVM calls.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Without its native library, Hadoop forks processes for each local file it creates or renames.
    "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}


def get_local_session(
    cores: int | str = "*", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local Spark session. The library also works with any other session."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName("tailrace")
    return builder.config(map={**LOCAL_SETTINGS, **(settings or {})}).getOrCreate()


def get_hot_group_threshold(spark: SparkSession) -> int:
    """Return the row count above which a key or partition is split across tasks."""
    return int(spark.conf.get(HOT_GROUP_SETTING, "100000"))


def get_max_broadcast_rows(spark: SparkSession) -> int:
    """Return the maximum number of fixed-width rows that the library will broadcast."""
    return int(spark.conf.get(BROADCAST_SETTING, "1000000"))


def get_max_batch_bytes(spark: SparkSession) -> int:
    """Return the maximum file bytes per micro-batch, which bounds reprocessing after a failure."""
    bytes_per_core = int(spark.conf.get(BATCH_BYTES_SETTING, str(128 << 20)))
    return bytes_per_core * spark.sparkContext.defaultParallelism


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the cluster's shared checkpoint directory.

    The directory must be configured, except in local mode, which falls back to a temporary one.
    """
    base_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not base_dir:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        base_dir = _local_temp_dir()
    return f"{base_dir.rstrip('/')}/tailrace/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` within the block. Lineage is kept, so executor loss only causes a recompute."""
    if rows.is_cached:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently[T](spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in order.

    The threads inherit the caller's job group, so cancelling the caller cancels them too.
    """
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


@cache
def _local_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="tailrace-")
