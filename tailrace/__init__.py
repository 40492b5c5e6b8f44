"""Stream rows into and out of keyed, partitioned Parquet tables with Spark."""

from tailrace.errors import ConflictError, UnknownTableError
from tailrace.operators.inserts import Receipt, insert, restore_records
from tailrace.operators.scans import fetch_page, scan, scan_range
from tailrace.sources.dataset import Dataset
from tailrace.sources.feed import Feed
from tailrace.sources.folders import Folder
from tailrace.sources.store import Store
from tailrace.sources.structure import Structure
from tailrace.streaming.groups import ReaderGroup, handover_cursor
from tailrace.streaming.live_flush import LiveFlush
from tailrace.streaming.reader import Reader, tail
from tailrace.streaming.routing import deliver_by_key, follow_by_key, replicate
from tailrace.streaming.sink import DistinctSink, Sink

__all__ = [
    "ConflictError",
    "Dataset",
    "DistinctSink",
    "Feed",
    "Folder",
    "LiveFlush",
    "Reader",
    "ReaderGroup",
    "Receipt",
    "Sink",
    "Store",
    "Structure",
    "UnknownTableError",
    "deliver_by_key",
    "fetch_page",
    "follow_by_key",
    "handover_cursor",
    "insert",
    "replicate",
    "restore_records",
    "scan",
    "scan_range",
    "tail",
]
