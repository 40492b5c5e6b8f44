"""Validate and parse raw inserts: a table name, a column list and rows of string cells."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_size,
    coalesce,
    col,
    count,
    exists,
    expr,
    lit,
    posexplode,
    struct,
    when,
)
from pyspark.sql.types import StructField

from tailrace.functions.cells import (
    INTEGER_PATTERN,
    get_cell_by_name,
    get_column_list_error,
    has_duplicates,
    is_ragged,
    is_full_match,
    parse_cell,
)
from tailrace.functions.positions import KEY
from tailrace.plans.skew import broadcast_if_small
from tailrace.sources.table import REFUSAL


def with_header_error(batches: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add the target's `key_column`, and `_refusal` for an unknown table or invalid column list."""
    table_columns = catalog.selectExpr(
        "table_name", "key_column", "column_defs.name AS _declared"
    )
    lookup = broadcast_if_small(table_columns)
    list_error = get_column_list_error(
        col("column_names"), col("_declared"), col("key_column")
    )
    error = when(col("key_column").isNull(), "unknown_table").otherwise(list_error)
    return (
        batches.join(lookup, "table_name", "left")
        .withColumn(REFUSAL, error)
        .drop("_declared")
    )


def validate_batches(batches: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each batch's number of copies, row count, and validation error or `ok`.

    Batches are validated before they are deduplicated, so that no cells are shuffled.
    """
    names = col("column_names")
    row_count = coalesce(array_size("row_cells"), lit(0))

    def has_null_key(cells: Column) -> Column:
        return get_cell_by_name(cells, names, col("key_column")).isNull()

    row_error = (
        when(row_count == 0, "empty")
        .when(exists("row_cells", lambda cells: is_ragged(cells, names)), "ragged_row")
        .when(exists("row_cells", has_null_key), "null_key")
    )
    status = coalesce(REFUSAL, row_error, lit("ok"))
    return (
        with_header_error(batches, catalog)
        .groupBy("batch_id", row_count.alias("row_count"), status.alias("verdict"))
        .agg(count("*").alias("copies"))
        .select("batch_id", "copies", "row_count", "verdict")
    )


def explode_batches(batches: DataFrame) -> DataFrame:
    """Explode batches into rows of `batch_id`, `column_names`, zero-based `row_no` and `cells`."""
    exploded = posexplode("row_cells").alias("row_no", "cells")
    return batches.select("batch_id", "column_names", exploded)


def typed_rows(df: DataFrame, columns: Sequence[StructField]) -> DataFrame:
    """Add the typed `columns` to `explode_batches` output, and `_refusal` for invalid rows."""
    cells = col("cells")
    names = col("column_names")
    raw = {
        f"_text_{column.name}": get_cell_by_name(cells, names, column.name)
        for column in columns
    }
    parsed = {c.name: parse_cell(col(f"_text_{c.name}"), c.dataType) for c in columns}
    parse_errors = (
        when(
            expr(f"`_text_{name}` IS NOT NULL AND `{name}` IS NULL"),
            f"malformed_{name}",
        )
        for name in parsed
    )
    reason = coalesce(when(is_ragged(cells, names), "ragged_row"), *parse_errors)
    return (
        df.withColumns(raw).withColumns(parsed).withColumn(REFUSAL, reason).drop(*raw)
    )


def parse_partial_updates(batches: DataFrame, key_column: str) -> DataFrame:
    """Deduplicate and explode `batches`, adding each row's integer-valued key or a `_refusal`."""
    cells = col("cells")
    names = col("column_names")
    key = get_cell_by_name(cells, names, key_column)
    reason = (
        when(exists(names, lambda name: name.isNull()), "null_column")
        .when(names.isNull() | ~array_contains(names, key_column), "key_omitted")
        .when(has_duplicates(names), "repeated_column")
        .when(is_ragged(cells, names), "ragged_row")
        .when(key.isNull() | ~is_full_match(key, INTEGER_PATTERN), "malformed_key")
    )
    df = explode_batches(batches.dropDuplicates(["batch_id"]))
    return df.withColumns({KEY: key, REFUSAL: reason})


def merge_updates(
    current: DataFrame, updates: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Upsert the valid rows from `parse_partial_updates` into `current`.

    A listed column is overwritten, even with null, and an omitted one keeps its value. Only
    the last update to list a column matters, so a single pass with partial aggregation is enough.
    `applied` holds the number of updates per key.
    """
    cells = col("cells")
    names = col("column_names")

    def with_version(
        is_update: bool, batch_id: Column, row_no: Column, value: Column
    ) -> Column:
        fields = {
            "is_update": lit(is_update),
            "batch": batch_id,
            "row": row_no,
            "value": value,
        }
        return struct(*(field.alias(name) for name, field in fields.items()))

    def wrap_current(name: str) -> Column:
        return with_version(False, lit(0), lit(0), col(name)).alias(name)

    def wrap_update(name: str) -> Column:
        incoming = with_version(
            True, col("batch_id"), col("row_no"), get_cell_by_name(cells, names, name)
        )
        return when(array_contains(names, name), incoming).alias(name)

    existing = current.select(KEY, *map(wrap_current, columns), lit(0).alias("applied"))
    accepted = updates.filter(col(REFUSAL).isNull())
    incoming = accepted.select(KEY, *map(wrap_update, columns), lit(1).alias("applied"))
    latest = (F.max(name)["value"].alias(name) for name in columns)
    return (
        existing.unionByName(incoming)
        .groupBy(KEY)
        .agg(*latest, F.sum("applied").alias("applied"))
    )
