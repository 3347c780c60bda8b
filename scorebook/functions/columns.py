"""Helpers for column names, predicates and aggregations."""

import sys
from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    col,
    concat_ws,
    lit,
    lower,
    median,
    replace,
    rint,
    transform,
    when,
)


def column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def storable_name(name: Column) -> Column:
    """Normalize a source field name by lowercasing it and replacing dots with underscores."""
    return replace(lower(name), lit("."), lit("_"))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating an expensive ``value`` once however often ``func`` references it."""
    return transform(array(value), lambda x: func(x))[0]


def has_duplicates(values: Column) -> Column:
    """Return whether an array contains duplicate values."""
    return array_size(array_distinct(values)) < array_size(values)


def is_finite(number: Column) -> Column:
    """Return false for NaN and infinities, and null for null. Supports Parquet predicate pushdown."""
    return number.between(-sys.float_info.max, sys.float_info.max)


def clamp(number: Column, low: float, high: float) -> Column:
    """Clamp a value to the inclusive range from ``low`` to ``high``, preserving nulls."""
    return when(number < low, low).when(number > high, high).otherwise(number)


def median_of_logs(log_value: Column) -> Column:
    """Compute the median of log values rounded to two decimals, as an aggregate expression.

    Rounding bounds the cardinality per group, and unlike an approximate quantile sketch, the result
    doesn't depend on row order.
    """
    return median(rint(log_value * 100)) / 100


def concat_matching_names(
    conditions: Mapping[str, Column], separator: str = ", "
) -> Column:
    """Concatenate the names whose condition is true, in the given order; return '' if none match."""
    return concat_ws(
        separator, *[when(condition, name) for name, condition in conditions.items()]
    )
