"""Reader groups that share a table's partitions and can be rebalanced when their size changes."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from tailrace.errors import ConflictError, require_positive
from tailrace.functions.positions import Cursor, SavedCursor
from tailrace.operators.scans import Consumer
from tailrace.session import run_concurrently
from tailrace.sources.bookmark import Bookmark, get_or_store_value
from tailrace.sources.dataset import Dataset
from tailrace.sources.folders import Folder
from tailrace.sources.store import Store
from tailrace.streaming.reader import Reader

_INSTANCE_PREFIX = "instance-"


class ReaderGroup:
    """A group of `instances` readers, where partition `p` is assigned to reader `p % instances`.

    Each reader has its own checkpoint under `checkpoint` and may run in a separate process.
    To resize the group, stop all readers and start a new group, in a new folder, from the
    `handover_cursor` of the old one.
    """

    def __init__(
        self,
        store: Store | Dataset,
        table_name: str,
        fetch_size: int,
        checkpoint: object,
        cursor: SavedCursor | None = None,
        *,
        instances: int,
        columns: Sequence[str] | None = None,
    ):
        require_positive(instances=instances)
        self._spark = store.spark
        folder = Folder(store.spark, checkpoint)
        if (
            saved_instances := get_or_store_value(folder / "instances", instances)
        ) != instances:
            raise ConflictError(f"{folder} is dealt to {saved_instances} instances")
        partition_ids = range(store.table(table_name).structure.partition_count)
        self.readers = [
            Reader(
                store,
                table_name,
                fetch_size,
                folder / f"{_INSTANCE_PREFIX}{instance_id}",
                cursor,
                partitions=partition_ids[instance_id::instances],
                columns=columns,
            )
            for instance_id in range(instances)
        ]
        # Save each start cursor now so a handover includes partitions of instances that never ran.
        for reader in self.readers:
            reader.bookmark()

    def drain(
        self, consumers: Sequence[Consumer], max_fetches: int | None = None
    ) -> None:
        """Drain all readers concurrently, each into its own consumer."""
        pairs = zip(self.readers, consumers, strict=True)
        run_concurrently(
            self._spark,
            *(
                partial(reader.drain, consumer, max_fetches)
                for reader, consumer in pairs
            ),
        )


def handover_cursor(checkpoint: Folder) -> Cursor:
    """Return a stopped group's committed offset for each partition, using only its checkpoints.

    An instance that failed during a fetch may have delivered it, so it must be restarted first.
    """
    cursor: Cursor = {}
    for name in checkpoint.names(_INSTANCE_PREFIX):
        progress = Bookmark(checkpoint / name / Reader.BOOKMARK).progress
        if progress.fetching is not None:
            raise ConflictError(f"{checkpoint / name} has not finished its last fetch")
        cursor |= progress.cursor
    return cursor
