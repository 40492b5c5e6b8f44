"""Runs NumPy kernels in Spark tasks, on chunks of bounded size.

Allocators retain their peak memory, both in the JVM and in the Python workers that Spark reuses. So
Arrow batches are kept small, unless the session configures their size explicitly, and workers
release unused memory after each large unit of work.
"""

from __future__ import annotations

import ctypes
import pickle
import sys
from collections.abc import Callable, Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tailrace.llm.arrays import changes, find_runs

PIECE_BYTES = 1 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = Mapping[str, Any]


def make_text_udf(
    spark: SparkSession, kernel: Callable[..., Columns], schema: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that returns a struct of `schema` for each text.

    `kernel` receives a list of UTF-8 texts, with nulls replaced by empty bytes, followed by any
    further arguments as Arrow arrays. It returns one array per field.
    """
    _limit_arrow_batch_size(spark)
    return_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(return_type)

    def apply(*columns: pa.Array) -> pa.Array:
        results = (
            kernel(
                as_bytes(columns[0][row_slice]),
                *(column[row_slice] for column in columns[1:]),
            )
            for row_slice in _iter_piece_slices(columns[0])
        )
        structs = [_batch(result, arrow_schema).to_struct_array() for result in results]
        _release_memory()
        return pa.concat_arrays(structs)

    return arrow_udf(apply, return_type)


def map_pieces(
    df: DataFrame,
    kernel: Callable[[pa.RecordBatch], Columns],
    schema: str,
    bulk: str = "text",
) -> DataFrame:
    """Apply `kernel` to chunks of `df` with about `PIECE_BYTES` of data in the `bulk` column."""
    _limit_arrow_batch_size(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in _iter_piece_slices(batch[bulk]):
                yield _batch(kernel(batch[row_slice]), arrow_schema)
        _release_memory()

    return df.mapInArrow(apply, schema)


def map_groups(
    groups: GroupedData, kernel: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply `kernel` to each group. The caller must ensure each group fits in a task's memory."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply(group: pa.Table) -> pa.Table:
        result = _batch(kernel(group), arrow_schema)
        if group.nbytes > PIECE_BYTES // 4:
            _release_memory()
        return pa.Table.from_batches([result])

    return groups.applyInArrow(apply, schema)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def as_bytes(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Convert each text to UTF-8 bytes, replacing nulls with empty bytes."""
    return (
        texts.cast(pa.large_binary())
        .fill_null(b"")
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


def share[T](spark: SparkSession, model: T) -> Broadcast[T]:
    """Broadcast a model of bounded size, together with its class definitions."""
    return spark.sparkContext.broadcast(_PickledWithCode(model))


class _PickledWithCode:
    """Unpickles as the wrapped object. A plain broadcast would pickle its classes by reference."""

    def __init__(self, model: object):
        self._model = model

    def __reduce__(self) -> tuple[Callable[[bytes], object], tuple[bytes]]:
        return pickle.loads, (cloudpickle.dumps(self._model),)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(4 * PIECE_BYTES))


def _release_memory() -> None:
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def _iter_piece_slices(bulk: pa.Array) -> Iterator[slice]:
    """Yield consecutive row slices. Rows are never split, and even empty rows have an overhead."""
    row_sizes = pc.binary_length(bulk).fill_null(0).to_numpy() + 64
    n_chunks = max(round(row_sizes.sum() / PIECE_BYTES), 1)
    chunk_ids = (np.cumsum(row_sizes) - 1) * n_chunks // max(row_sizes.sum(), 1)
    for first, last in zip(*find_runs(changes(chunk_ids)), strict=True):
        yield slice(first, last + 1)


def _batch(columns: Columns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict(dict(columns), arrow_schema)
