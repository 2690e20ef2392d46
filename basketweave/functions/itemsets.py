"""Column expressions for itemsets.

An itemset is an ``ARRAY<STRING>`` in canonical form: no nulls, no duplicates, sorted by code point.
Equal sets are then equal arrays, so they can be grouped, joined and ordered directly.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    col,
    expr,
    size,
    sort_array,
    transform,
)

_DIRECT_LOOKUPS = 6


def canonicalize_itemset(items: Column | str) -> Column:
    """Drop nulls, deduplicate and sort an ID array. IDs sort as strings: '100' precedes '98'."""
    return sort_array(array_distinct(array_compact(items)))


def is_subset(items: str, superset: str) -> Column:
    """Check whether every element of the ``items`` column occurs in the ``superset`` column.

    The first few elements are looked up individually. This resolves nearly every check without
    building the hash set that ``array_except`` needs, and stays in generated code, whereas a lambda
    would fall back to interpreted evaluation.
    """
    lookups = [
        f"array_contains({superset}, {items}[{index}])"
        for index in range(_DIRECT_LOOKUPS)
    ]
    checks = [*lookups, f"size(array_except({items}, {superset})) = 0"]
    return expr(
        " AND ".join(
            f"(size({items}) <= {index} OR {check})"
            for index, check in enumerate(checks)
        )
    )


def drop_one_subsets(items: Column | str) -> Column:
    """Return all subsets formed by removing exactly one item."""
    return transform(items, lambda item: array_remove(items, item))


def itemset_to_string(items: Column | str) -> Column:
    """Join the item IDs with commas, without escaping."""
    return array_join(items, ",")


def itemset_size(items: Column | str) -> Column:
    """Return the number of items as ``BIGINT``."""
    return size(items).cast("long")


def itemset_sort_keys(items: str = "items") -> list[Column]:
    """Return keys that sort itemsets by size, then element-wise rather than by joined string."""
    return [size(items), col(items)]


def itemset_columns(items: str = "items") -> list[Column]:
    """Flatten an itemset into the ``itemset`` and ``set_size`` columns."""
    return [
        itemset_to_string(items).alias("itemset"),
        itemset_size(items).alias("set_size"),
    ]


def basket_columns(items: str = "items") -> list[Column]:
    """Flatten a basket's items into the ``basket`` and ``basket_size`` columns."""
    return [
        itemset_to_string(items).alias("basket"),
        itemset_size(items).alias("basket_size"),
    ]
