"""Exact arithmetic on counts and timestamps."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, col, expr, lit


def to_exact_decimal(count: Column | str | int) -> Column:
    """Cast a count to decimal so that the product of two counts is exact and cannot overflow."""
    column = col(count) if isinstance(count, str) else lit(count)
    return column.cast("decimal(19,0)")


def ceil_div(numerator: Column, denominator: int) -> Column:
    """Return the ceiling of a non-negative ratio without using floating-point arithmetic."""
    return call_function("div", numerator + (denominator - 1), lit(denominator))


def to_epoch_micros_ntz(timestamp_col: str) -> Column:
    """Convert a ``TIMESTAMP_NTZ`` or date to epoch microseconds, ignoring the session time zone."""
    return expr(
        f"(cast(`{timestamp_col}` AS TIMESTAMP_NTZ) - TIMESTAMP_NTZ '1970-01-01 00:00:00')"
        " div INTERVAL '0.000001' SECOND"
    )
