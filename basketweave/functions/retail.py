"""Expressions that validate and normalise the fields of retail transactions."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    concat_ws,
    contains,
    date_format,
    get,
    length,
    lit,
    lpad,
    nullif,
    regexp_extract,
    right,
    rlike,
    when,
)

# An optional sign and ASCII digits of any length, with spaces allowed around them.
_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"


def get_unquoted_field(fields: Column | str, index: int) -> Column:
    """Return the field at the zero-based ``index`` without outer double quotes; null if missing."""
    return btrim(get(fields, index), lit('"'))


def is_integer(text: Column | str) -> Column:
    """Check whether a string represents an integer. Returns null for null input."""
    return rlike(text, lit(_INTEGER_PATTERN))


def normalize_integer_string(text: Column | str, zero: str) -> Column:
    """Strip spaces, the plus sign and leading zeros, returning ``zero`` if no digits remain.

    IDs are kept as strings throughout because they can overflow any numeric type.
    """
    digits = regexp_extract(text, "[1-9][0-9]*", 0)
    sign = when(contains(text, lit("-")), "-").otherwise("")
    return when(digits == "", zero).otherwise(concat(sign, digits))


def format_short_date(date_parts: Column | str) -> Column:
    """Format month, day and year strings as ``MM/DD/YY`` without validating the date."""
    month, day, year = (get(date_parts, index) for index in range(3))
    return concat_ws("/", _zero_pad(month), _zero_pad(day), right(year, lit(2)))


def customer_day_key(day: Column | str, customer_id: Column | str) -> Column:
    """Build the ``MM/DD/YY-customer`` key from a date and a numeric ID. ID 0 is left blank."""
    id_string = nullif(customer_id, lit(0)).cast("string")
    return concat(date_format(day, "MM/dd/yy"), lit("-"), coalesce(id_string, lit("")))


def _zero_pad(part: Column) -> Column:
    return when(length(part) < 2, lpad(part, 2, "0")).otherwise(part)
