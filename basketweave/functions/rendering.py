"""Itemset formatting and parsing for the text report."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    contains,
    get,
    length,
    lit,
    regexp_replace,
    replace,
    size,
    split,
    substring,
    transform,
    when,
)


def format_itemset(items: Column | str) -> Column:
    """Format an itemset as ``('a')`` or ``('a', 'b')``. A singleton's ID is never escaped."""
    single = _wrap_in_quotes("'", get(items, 0))
    multiple = array_join(transform(items, _string_literal), ", ")
    return concat(
        lit("("), when(size(items) == 1, single).otherwise(multiple), lit(")")
    )


def parse_itemset(ids: Column | str) -> Column:
    """Parse the text that :func:`format_itemset` puts in parentheses. IDs must have no commas."""
    quoted = split(ids, ", ")
    unquoted = transform(quoted, lambda text: substring(text, 2, length(text) - 2))
    unescaped = transform(
        unquoted, lambda text: regexp_replace(text, r"(?s)\\(.)", "$1")
    )
    return when(contains(ids, lit(",")), unescaped).otherwise(unquoted)


def is_rendered(text: Column) -> Column:
    """Check whether ``text`` is one itemset in :func:`format_itemset` form, with comma-free IDs."""
    literal = "|".join(
        rf"{quote}(?:[^,{quote}\\]++|\\[^,])*+{quote}" for quote in "'\""
    )
    return text.rlike(rf"\A\((?:'[^,]*'|(?:{literal})(?:, (?:{literal}))++)\)\z")


def _string_literal(item: Column) -> Column:
    """Quote an ID as Python would, using double quotes if that avoids escaping an apostrophe."""
    escaped = replace(item, lit("\\"), lit("\\\\"))
    return when(
        item.contains("'") & ~item.contains('"'), _wrap_in_quotes('"', escaped)
    ).otherwise(_wrap_in_quotes("'", replace(escaped, lit("'"), lit("\\'"))))


def _wrap_in_quotes(quote: str, text: Column) -> Column:
    return concat(lit(quote), text, lit(quote))
