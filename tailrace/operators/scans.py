"""Read records by position, using partition filters, offset ranges or pagination."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from tailrace.errors import require_positive
from tailrace.functions.positions import MAX_OFFSET, Cursor, SavedCursor, after, between
from tailrace.plans.offset_index import find_nearby_page_end, find_page_end_cursors
from tailrace.sources.bookmark import Bookmark

PAGES_PER_PLAN = 1_024

# Receives a batch of records and its batch number. After a failure, the same records are
# redelivered with the same number, so the consumer can implement exactly-once semantics.
Consumer = Callable[[DataFrame, int], object]
# Returns the records between a start cursor (exclusive) and an end cursor (inclusive).
RangeReader = Callable[[Cursor, Cursor], DataFrame]


class Page(NamedTuple):
    """A page of records and the cursor for the next fetch."""

    records: DataFrame
    next_cursor: SavedCursor


def scan(
    records: DataFrame,
    cursor: SavedCursor | None = None,
    partitions: Collection[int] | None = None,
) -> DataFrame:
    """Return batch or streaming records after `cursor`, optionally limited to `partitions`."""
    return records.filter(after(cursor or {}, partitions))


def scan_range(records: DataFrame, start: SavedCursor, end: SavedCursor) -> DataFrame:
    """Return the records in `(start, end]`. Adjacent ranges have no gaps or overlaps."""
    return records.filter(between(start, end))


def fetch_page(records: DataFrame, cursor: SavedCursor, page_size: int) -> Page:
    """Fetch the first `page_size` records after `cursor` from each partition.

    Only partitions that are exhausted or have a large offset gap need more than a bounded lookahead.
    """
    require_positive(page_size=page_size)
    end = find_nearby_page_end(records, cursor, page_size)
    unresolved_records = scan(records, {**cursor, **dict.fromkeys(end, MAX_OFFSET)})
    for fallback_end in find_page_end_cursors(
        unresolved_records, page_size, max_pages=1
    ):
        end |= fallback_end
    return Page(scan_range(records, cursor, end), {**cursor, **end})


def drain_pages(
    records: DataFrame,
    page_size: int,
    bookmark: Bookmark,
    consumer: Consumer,
    should_continue: Callable[[], bool] = lambda: True,
) -> bool:
    """Deliver all remaining pages to `consumer`, advancing `bookmark` after each delivery.

    Returns True once all pages are delivered, or False if stopped early by `should_continue`.
    """
    require_positive(page_size=page_size)
    read_range = partial(scan_range, records)
    finish_pending_fetch(read_range, bookmark, consumer)
    while True:
        end_cursors = find_page_end_cursors(
            scan(records, bookmark.progress.cursor), page_size, PAGES_PER_PLAN
        )
        delivered_all = deliver_pages(
            read_range, end_cursors, bookmark, consumer, should_continue
        )
        if not delivered_all or len(end_cursors) < PAGES_PER_PLAN:
            return delivered_all


def deliver_pages(
    read_range: RangeReader,
    end_cursors: Iterable[Cursor],
    bookmark: Bookmark,
    consumer: Consumer,
    should_continue: Callable[[], bool],
) -> bool:
    """Deliver one page per end cursor. Return False if stopped early by `should_continue`."""
    for end in end_cursors:
        if not should_continue():
            return False
        bookmark.save(fetching=end)
        finish_pending_fetch(read_range, bookmark, consumer)
    return True


def finish_pending_fetch(
    read_range: RangeReader, bookmark: Bookmark, consumer: Consumer
) -> None:
    """Deliver the pending fetch recorded in `bookmark`, if any, and commit its offsets."""
    progress = bookmark.progress
    if progress.fetching is None:
        return
    consumer(read_range(progress.cursor, progress.fetching), progress.fetch_no)
    cursor = progress.cursor | progress.fetching
    bookmark.save(cursor=cursor, fetch_no=progress.fetch_no + 1, fetching=None)
