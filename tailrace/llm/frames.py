"""DataFrame transformations and column expressions shared by several operators."""

from __future__ import annotations

import string
from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    lit,
    log2,
    max_by,
    regexp_count,
    row_number,
    struct,
    to_json,
    transform,
    translate,
)

from tailrace.plans.skew import split_match_candidates
from tailrace.sources.folders import new_scratch_folder

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return regexp_count(coalesce(text, lit("")), lit(WORD_PATTERN)).cast("long")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` uses it inside a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def get_unused_column_name(df: DataFrame, prefix: str) -> str:
    """Return a column name that does not collide with any column in `df`."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name for n in count() if (name := f"_{prefix}{n}") not in existing_names
    )


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Add each field of `struct_expr` as a column, replacing any column of the same name."""
    temp_column = get_unused_column_name(df, "result")
    df = df.withColumn(temp_column, struct_expr)
    fields = df.schema[temp_column].dataType.names
    return df.withColumns({field: col(temp_column)[field] for field in fields}).drop(
        temp_column
    )


def deduplicate_by_id(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Deduplicate by id, keeping the row whose text sorts last. Rows with a null id are all kept.

    Ids are counted first so that the shuffle is mostly limited to rows with duplicate ids. Partial
    aggregation in each task handles skew, even when one id covers a third of all rows.
    """
    key_column, count_column, row_column = (
        get_unused_column_name(docs, prefix) for prefix in ("key", "size", "row")
    )
    keyed_df = docs.withColumn(key_column, col(id_column))
    duplicate_ids_df = (
        keyed_df.groupBy(key_column)
        .agg(F.count(key_column).alias(count_column))
        .filter(col(count_column) > 1)
    )
    if duplicate_ids_df.isEmpty():
        return docs
    duplicate_ids_df = new_scratch_folder(docs.sparkSession, "ids").save(
        duplicate_ids_df
    )
    candidates_df, unique_df = (
        df.drop(key_column)
        for df in split_match_candidates(keyed_df, duplicate_ids_df, [key_column])
    )
    max_row = max_by(struct("*"), struct(text_column, to_json(struct("*"))))
    deduplicated_df = (
        candidates_df.groupBy(id_column)
        .agg(max_row.alias(row_column))
        .select(f"{row_column}.*")
    )
    return unique_df.union(deduplicated_df)


def select_texts_by_id(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Return `id` (long) and `text`, with one row per non-null id chosen by `deduplicate_by_id`."""
    texts_df = docs.select(
        col(id_column).cast("long").alias("id"),
        col(text_column).cast("string").alias("text"),
    )
    return deduplicate_by_id(texts_df.filter(col("id").isNotNull()), "id", "text")


def sample_per_class(
    df: DataFrame, label: str, hash_column: str, limit: int
) -> DataFrame:
    """Return the `limit` rows with the lowest `hash_column` values for each `label`.

    Hashes must be unique within a class. Each class is prefiltered to a hash range holding at most
    about twice `limit` rows, so no task has to rank a large class. `df` is scanned twice.
    """
    magnitude = ceil(log2(col(hash_column).cast("double") + 2.0**63 + 1))
    counts_df = df.groupBy(label, magnitude.alias("_magnitude")).count()
    preceding_count = F.sum("count").over(
        Window.partitionBy(label).orderBy("_magnitude")
    ) - col("count")
    buckets_df = counts_df.withColumn("_below", preceding_count).filter(
        col("_below") < limit
    )
    # Safe to broadcast: at most 65 rows per class, and callers limit the number of classes.
    candidates_df = df.withColumn("_magnitude", magnitude).join(
        broadcast(buckets_df), [label, "_magnitude"], "left_semi"
    )
    rank = row_number().over(Window.partitionBy(label).orderBy(hash_column))
    return (
        candidates_df.withColumn("_rank", rank)
        .filter(col("_rank") <= limit)
        .select(*df.columns)
    )
