"""A payload hash index for finding stored records that may duplicate incoming rows."""

from __future__ import annotations

import zlib
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64
from pyspark.sql.types import StructType

from tailrace.functions.positions import OFFSET, PARTITION, POSITION
from tailrace.plans.skew import bloom_prefilter
from tailrace.sources.feed import Feed
from tailrace.sources.folders import Folder
from tailrace.sources.structure import POSITION_FIELDS
from tailrace.sources.table import Table

DIGEST = "_digest"


class PayloadDigests:
    """An index of the position and `payload` hash of each record in `table`, stored under `folder`.

    Each stored payload is hashed once. Digest batches are numbered by the last commit they
    cover, so the index can catch up with the table after any failure.
    """

    def __init__(self, table: Table, payload: Sequence[str], folder: Folder):
        self._table = table
        schema = table.structure.writable
        payload_hash = xxhash64(
            *(col(name).cast(schema[name].dataType) for name in payload)
        )
        self._digest = payload_hash.alias(DIGEST)
        index_folder = folder / f"digests-{zlib.crc32(','.join(payload).encode()):08x}"
        self._stored = Feed(
            index_folder, StructType(list(POSITION_FIELDS)).add(DIGEST, "long")
        )

    def lookalikes(self, df: DataFrame) -> DataFrame:
        """Return a superset of the stored records whose payload matches a row in `df`.

        Only the offset range from the first to the last matching digest is read in each partition.
        """
        self._catch_up()
        digests_df = df.select(self._digest).distinct()
        matches_df = bloom_prefilter(self._stored.read(), digests_df, [DIGEST]).join(
            digests_df, DIGEST, "left_semi"
        )
        ranges = (
            matches_df.groupBy(PARTITION)
            .agg(F.min(OFFSET) - 1, F.max(OFFSET))
            .collect()
        )
        return self._table.read_range(
            *({row[0]: row[bound] for row in ranges} for bound in (1, 2))
        )

    def _catch_up(self) -> None:
        last_indexed = self._table.snapshot_at(
            max(self._stored.batch_numbers(), default=0)
        )
        head = self._table.snapshot()
        if head.end != last_indexed.end:
            new_records = self._table.read_range(last_indexed.end, head.end)
            self._stored.write(new_records.select(*POSITION, self._digest), head.number)
