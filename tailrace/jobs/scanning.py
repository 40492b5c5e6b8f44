"""Batch jobs that read stored tables by partition and offset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tailrace.functions.amounts import amount_total
from tailrace.functions.positions import ENVELOPE, PARTITION
from tailrace.jobs.workspace import Workspace
from tailrace.operators.catalog import (
    describe_tables,
    get_key_ranges,
    offset_range_aggs,
)
from tailrace.operators.scans import drain_pages, fetch_page, scan, scan_range
from tailrace.sources.bookmark import Bookmark
from tailrace.sources.dataset import Dataset
from tailrace.sources.feed import Feed

ARCHIVED_PARTITIONS = (2, 5, 9, 13)
PAGES_PER_BACKLOG = 8


def scan_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read four partitions of `reading_log`, each from its offset in the `archive` cursor.

    This lets multiple jobs split a table by partition. Returns the records as stored.
    """
    dataset = Dataset(spark, data_dir)
    return scan(
        dataset.rows("reading_log"), dataset.cursor("archive"), ARCHIVED_PARTITIONS
    )


def read_between_cursors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the records of `reading_log` that `billing` has read and `archive` has not.

    The range is bounded at both ends, as required for a backfill or an incremental batch run.
    """
    dataset = Dataset(spark, data_dir)
    records = dataset.table("reading_log").read()
    return scan_range(records, dataset.cursor("archive"), dataset.cursor("billing"))


def scan_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch the next two pages for `billing`, each with up to `read_count` records per partition.

    Returns an empty DataFrame if the reader is not registered or has no valid page size.
    """
    dataset = Dataset(spark, data_dir)
    records = (
        dataset.table("reading_log").read().select(*ENVELOPE, "reading_id", "amount")
    )

    def add_page_number(page_no: int, df: DataFrame) -> DataFrame:
        return df.select(lit(page_no).alias("page_no"), "*")

    reader_config = (
        dataset.rows("readers").filter("reader = 'billing' AND read_count > 0").first()
    )
    if reader_config is None:
        return add_page_number(1, records.filter(lit(False)))
    first_page = fetch_page(
        records, dataset.cursor("billing"), reader_config.read_count
    )
    second_page = fetch_page(records, first_page.next_cursor, reader_config.read_count)
    return add_page_number(1, first_page.records).unionByName(
        add_page_number(2, second_page.records)
    )


def drain_in_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate `reading_log` in eight pages, checkpointing the cursor after each page.

    The job stops halfway and resumes using only the saved cursor.
    """
    workspace = Workspace(spark, data_dir, "drain_in_pages")
    table = workspace.data.table("reading_log")
    page_size = max(1, -(-table.backlog({}) // PAGES_PER_BACKLOG))

    def aggregate_page(page_df: DataFrame, page_no: int) -> DataFrame:
        round_no = lit(page_no + 1).alias("round_no")
        return (
            page_df.groupBy(PARTITION)
            .agg(*offset_range_aggs(), amount_total())
            .select(round_no, "*")
        )

    def process_page(page_df: DataFrame, page_no: int) -> None:
        report.write(aggregate_page(page_df, page_no), page_no)

    records = table.read()
    report = Feed(workspace.folder / "pages", aggregate_page(records, 0).schema)
    bookmark = Bookmark(workspace.checkpoint())
    pages_before_restart = PAGES_PER_BACKLOG // 2
    drain_pages(
        records,
        page_size,
        bookmark,
        process_page,
        lambda: bookmark.progress.fetch_no < pages_before_restart,
    )
    drain_pages(records, page_size, Bookmark(workspace.checkpoint()), process_page)
    return report.read()


def scan_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the offset ranges of each key in `reading_log` without reading payload columns.

    Returns one row per key and partition with the record count and the first and last offsets,
    which a replay can seek to.
    """
    return get_key_ranges(Dataset(spark, data_dir).rows("reading_log"))


def describe_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe every partition of every declared table, including empty partitions.

    Returns the table's key, partition count and column names, with the partition's record count
    and offset range.
    """
    dataset = Dataset(spark, data_dir)
    return describe_tables(dataset.catalog(), dataset.positions())
