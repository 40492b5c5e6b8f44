"""Matches each posting to its key's first occurrence, scaling to one key per word of a corpus.

A self-join would produce all pairs of documents that share a key. Here each posting is matched only
to the first document, so the work is linear. Postings are shuffled twice, by key and then by
document, and are packed into one row per bucket because a Spark row per posting would double their
size. The bucket count scales with the input, so each bucket fits in a task's memory. When there are
too many buckets to pack rows efficiently, postings are first partitioned into ranges of buckets.

To avoid skew, hot keys are detected up front. Their postings are partitioned by document instead of
by key, and their first occurrences are broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, spark_partition_id, struct

from tailrace.llm.arrays import (
    SortedKeyIndex,
    sizes_to_bounds,
    changes,
    find_runs,
    mix64,
)
from tailrace.llm.tasks import (
    PIECE_BYTES,
    Columns,
    map_groups,
    map_pieces,
    share,
    get_shuffle_partitions,
)

BUCKET_POSTINGS = 500_000
FAN_OUT = 16_384
MAX_HOT_KEYS = 100_000
HOT_KEY_THRESHOLD = 8

_PACKED_SCHEMA = "bucket int, packed binary"


class Postings(NamedTuple):
    """Parallel 64-bit arrays: `key` occurs in document `holder` at position `place`."""

    key: np.ndarray
    holder: np.ndarray
    place: np.ndarray


class SharedPostings(NamedTuple):
    """Postings whose key occurs in multiple documents, each with that key's first posting."""

    holder: np.ndarray
    place: np.ndarray
    first_holder: np.ndarray
    first_place: np.ndarray


class _HotKeys(NamedTuple):
    """Frequent keys, each with its first posting and whether it occurs in multiple documents."""

    keys: SortedKeyIndex
    holder: np.ndarray
    place: np.ndarray
    is_shared: np.ndarray


def summarise_shared(
    df: DataFrame,
    build_postings: Callable[[pa.RecordBatch], Postings],
    summarise: Callable[[SharedPostings], Columns],
    schema: str,
    n_postings: int,
) -> DataFrame:
    """Build postings from `df` and summarise the keys each document shares with other documents.

    Args:
        build_postings: Returns the postings for a batch of `df`, sized by its `text` column.
        summarise: Takes all shared postings for a set of documents and returns rows of `schema`.
            A key's first posting is the one with the smallest `(holder, place)`.
        n_postings: Estimated total number of postings.
    """
    n_buckets = max(math.ceil(n_postings / BUCKET_POSTINGS), get_shuffle_partitions(df))
    # Lower the threshold for larger inputs, where a key can overflow a bucket yet be rare per batch.
    min_count = max(2, min(HOT_KEY_THRESHOLD, PIECE_BYTES // (32 * n_buckets)))
    hot_keys_broadcast = share(
        df.sparkSession, _hot_keys(df, build_postings, min_count)
    )

    def get_partition_key(
        key: np.ndarray, doc_id: np.ndarray, _: np.ndarray
    ) -> np.ndarray:
        return np.where(hot_keys_broadcast.value.keys.find(key) >= 0, doc_id, key)

    key_exchange = _Exchange(n_buckets, len(Postings._fields), get_partition_key)
    doc_exchange = _Exchange(
        n_buckets, len(SharedPostings._fields), lambda doc_id, *_: doc_id
    )

    def match_postings(bucket: pa.Table) -> Columns:
        shared = _find_shared_postings(
            Postings(*key_exchange.unpack(bucket)), hot_keys_broadcast.value
        )
        order = np.lexsort((shared.place, shared.first_holder, shared.holder))
        return doc_exchange.pack([column[order] for column in shared])

    packed_postings = map_pieces(
        df, lambda batch: key_exchange.pack(build_postings(batch)), _PACKED_SCHEMA
    )
    doc_buckets = doc_exchange.gather(
        map_groups(key_exchange.gather(packed_postings), match_postings, _PACKED_SCHEMA)
    )
    return map_groups(
        doc_buckets,
        lambda bucket: summarise(SharedPostings(*doc_exchange.unpack(bucket))),
        schema,
    )


def _hot_keys(
    df: DataFrame, build_postings: Callable[[pa.RecordBatch], Postings], min_count: int
) -> _HotKeys:
    """Find the most frequent keys that reach `min_count` in a batch. Only affects performance."""

    def count_frequent_keys(batch: pa.RecordBatch) -> Columns:
        keys, counts = np.unique(build_postings(batch).key, return_counts=True)
        return {"key": keys[counts >= min_count], "n": counts[counts >= min_count]}

    counts = (
        map_pieces(df, count_frequent_keys, "key long, n long").groupBy("key").sum("n")
    )
    top_keys = counts.orderBy(desc("sum(n)"), "key").limit(MAX_HOT_KEYS).toArrow()
    key_index = SortedKeyIndex(np.sort(top_keys["key"].to_numpy()))
    if not len(top_keys):
        return _HotKeys(key_index, key_index.keys, key_index.keys, key_index.keys > 0)
    index_broadcast = share(df.sparkSession, key_index)

    def find_first_and_last(batch: pa.RecordBatch) -> Columns:
        postings = build_postings(batch)
        is_hot = index_broadcast.value.find(postings.key) >= 0
        sorted_postings, first, last = _group_by_key(
            Postings(*(column[is_hot] for column in postings))
        )
        return {
            **{
                name: column[first]
                for name, column in sorted_postings._asdict().items()
            },
            "last_holder": sorted_postings.holder[last],
        }

    occurrences = map_pieces(
        df, find_first_and_last, "key long, holder long, place long, last_holder long"
    )
    occurrences = occurrences.groupBy("key").agg(
        F.min(struct("holder", "place")).alias("first"),
        F.max("last_holder").alias("last_holder"),
    )
    table = occurrences.select("key", "first.*", "last_holder").toArrow().sort_by("key")
    _, first_doc_ids, first_positions, last_doc_ids = (
        column.to_numpy() for column in table.columns
    )
    return _HotKeys(
        key_index, first_doc_ids, first_positions, first_doc_ids != last_doc_ids
    )


def _find_shared_postings(postings: Postings, hot_keys: _HotKeys) -> SharedPostings:
    hot_key_indices = hot_keys.keys.find(postings.key)
    hot_rows = np.flatnonzero(hot_key_indices >= 0)
    hot_rows = hot_rows[hot_keys.is_shared[hot_key_indices[hot_rows]]]

    sorted_keys = np.sort(postings.key)
    is_duplicate = (
        SortedKeyIndex(np.unique(sorted_keys[~changes(sorted_keys)])).find(postings.key)
        >= 0
    )
    cold_postings, first, last = _group_by_key(
        Postings(*(column[is_duplicate & (hot_key_indices < 0)] for column in postings))
    )
    is_shared = np.repeat(
        cold_postings.holder[first] != cold_postings.holder[last], last - first + 1
    )
    first = np.repeat(first, last - first + 1)[is_shared]
    return SharedPostings(
        np.concatenate([postings.holder[hot_rows], cold_postings.holder[is_shared]]),
        np.concatenate([postings.place[hot_rows], cold_postings.place[is_shared]]),
        np.concatenate(
            [hot_keys.holder[hot_key_indices[hot_rows]], cold_postings.holder[first]]
        ),
        np.concatenate(
            [hot_keys.place[hot_key_indices[hot_rows]], cold_postings.place[first]]
        ),
    )


def _group_by_key(postings: Postings) -> tuple[Postings, np.ndarray, np.ndarray]:
    """Return the sorted postings and the indices of each key's first and last posting."""
    order = np.lexsort(postings[::-1])
    sorted_postings = Postings(*(column[order] for column in postings))
    return sorted_postings, *find_runs(changes(sorted_postings.key))


@dataclass(frozen=True)
class _Exchange:
    """Hash-partitions parallel 64-bit arrays into buckets by the key that `route` returns."""

    buckets: int
    n_columns: int
    route: Callable[..., np.ndarray]

    @property
    def spans(self) -> list[int]:
        """The number of buckets per packed row at each shuffle stage; 1 at the final stage."""
        spans = [1]
        while spans[-1] * FAN_OUT < self.buckets:
            spans.append(spans[-1] * FAN_OUT)
        return spans[::-1]

    def pack(self, columns: Sequence[np.ndarray], stage: int = 0) -> Columns:
        """Serialize `columns` into rows, each a header of column byte widths followed by the data.

        Bytes of equal significance are stored together, so that neighbouring ids compress well.
        """
        bucket_ids = (
            mix64(self.route(*columns).view(np.uint64))
            % self.buckets
            // self.spans[stage]
        )
        order = np.argsort(
            bucket_ids.astype(np.min_scalar_type(self.buckets)), kind="stable"
        )
        first, _ = find_runs(changes(bucket_ids[order]))
        max_values = (column.view(np.uint64).max(initial=0) for column in columns)
        widths = [np.min_scalar_type(value).itemsize for value in max_values]
        byte_planes = np.empty((sum(widths), len(order)), np.uint8)
        for column, (start, end) in zip(
            columns, pairwise(sizes_to_bounds(widths)), strict=True
        ):
            byte_planes[start:end] = (
                column[order].view(np.uint8).reshape(-1, 8).T[: end - start]
            )
        payloads = (
            byte_planes[:, start:end] for start, end in pairwise([*first, len(order)])
        )
        return {
            "bucket": bucket_ids[order[first]].astype(np.int32),
            "packed": [bytes(widths) + payload.tobytes() for payload in payloads],
        }

    def unpack(self, batch: pa.Table | pa.RecordBatch) -> list[np.ndarray]:
        """Deserialize packed rows and concatenate them into one array per column."""
        packed = [np.frombuffer(row.as_buffer(), np.uint8) for row in batch["packed"]]
        widths = [row[: self.n_columns].tolist() for row in packed]
        payloads = [
            row[self.n_columns :].reshape(sum(row_widths), -1)
            for row, row_widths in zip(packed, widths, strict=True)
        ]
        bounds = sizes_to_bounds(
            [byte_planes.shape[1] for byte_planes in payloads]
        ).tolist()
        columns = np.zeros((self.n_columns, bounds[-1], 8), np.uint8)
        for byte_planes, row_widths, (start, end) in zip(
            payloads, widths, pairwise(bounds), strict=True
        ):
            for column, width in zip(columns, row_widths, strict=True):
                column[start:end, :width], byte_planes = (
                    byte_planes[:width].T,
                    byte_planes[width:],
                )
        return list(columns.view(np.int64)[:, :, 0])

    def gather(self, packed: DataFrame) -> GroupedData:
        """Shuffle and group rows by bucket, using partitions that Spark will not coalesce."""
        n_partitions = get_shuffle_partitions(packed)
        for stage, span in enumerate(self.spans[:-1], start=1):
            salt = spark_partition_id() % math.ceil(n_partitions * span / self.buckets)
            repartitioned = packed.withColumn("lane", salt).repartition(
                n_partitions, "bucket", "lane"
            )
            repack = partial(self._repack, stage)
            packed = map_pieces(
                repartitioned.sortWithinPartitions("bucket"),
                repack,
                _PACKED_SCHEMA,
                "packed",
            )
        return packed.repartition(n_partitions, "bucket").groupBy("bucket")

    def _repack(self, stage: int, batch: pa.RecordBatch) -> Columns:
        return self.pack(self.unpack(batch), stage)
