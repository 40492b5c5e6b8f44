"""Validation and parsing of the column lists and string cells that writers send."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_position,
    get,
    lit,
    size,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    LongType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

INTEGER_PATTERN = r"-?[0-9]{1,18}"
TIMESTAMP_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether all of `text` matches; unlike `$`, this does not allow a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def has_duplicates(values: Column) -> Column:
    """Check whether an array contains duplicate values."""
    return size(array_distinct(values)) < size(values)


def get_column_list_error(
    column_names: Column, schema_names: Column, key_column: Column
) -> Column:
    """Return the validation error for an insert's column list, or null if it is valid."""
    return (
        when(column_names.isNull() | (size(column_names) == 0), "no_columns")
        .when(
            size(array_except(column_names, array_compact(schema_names))) > 0,
            "unknown_column",
        )
        .when(has_duplicates(column_names), "repeated_column")
        .when(~array_contains(column_names, key_column), "key_omitted")
    )


def is_ragged(cells: Column, column_names: Column) -> Column:
    """Check whether `cells` is null or differs in length from `column_names`."""
    return cells.isNull() | (size(cells) != size(column_names))


def get_cell_by_name(cells: Column, column_names: Column, name: Column | str) -> Column:
    """Return the cell for column `name`, or null if it is not in `column_names`."""
    return get(cells, array_position(column_names, name).cast("int") - 1)


def parse_cell(text: Column, data_type: DataType) -> Column:
    """Parse `text` as `data_type`, returning null unless it matches the type's strict format.

    Spark's casts accept padding, exponents, `yes` and extra decimal places. A loader must reject
    these, since the stored value would differ from what was sent.
    """
    if isinstance(data_type, StringType):
        return text
    pattern = _get_type_pattern(data_type)
    if pattern is None:
        return lit(None).cast(data_type)
    return when(is_full_match(text, pattern), text.try_cast(data_type))


def _get_type_pattern(data_type: DataType) -> str | None:
    match data_type:
        case LongType():
            return INTEGER_PATTERN
        case BooleanType():
            return "true|false"
        case TimestampNTZType() | TimestampType():
            return TIMESTAMP_PATTERN
        case DecimalType(precision=precision, scale=scale):
            fraction = rf"(?:\.[0-9]{{1,{scale}}})?" if scale else ""
            return rf"-?[0-9]{{1,{max(precision - scale, 1)}}}{fraction}"
    return None
