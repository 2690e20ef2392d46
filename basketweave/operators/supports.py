"""Support thresholds and single-item support counts."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, greatest, lit, monotonically_increasing_id

from basketweave.functions.arithmetic import ceil_div
from basketweave.operators.baskets import Baskets
from basketweave.staging import StagedTable, join_staged_table, stage


@dataclass(frozen=True)
class Share:
    """A relative support threshold: one basket in ``one_in``, with a minimum of ``at_least``."""

    one_in: int
    at_least: int = 1

    def __post_init__(self):
        if self.one_in < 1:
            raise ValueError(f"one_in must be 1 or more, not {self.one_in}")

    def of(self, basket_count: int) -> int:
        """Return the absolute threshold for the given number of baskets."""
        return max(self.at_least, -(-basket_count // self.one_in))

    def of_column(self, count_col: str) -> Column:
        """Return the absolute threshold for a column of basket counts."""
        return greatest(lit(self.at_least), ceil_div(col(count_col), self.one_in))


# Minimum support as a basket count, a fraction of the baskets (per group, when grouping), or a
# table with a ``min_support`` for each group.
Threshold = int | Share | DataFrame | StagedTable

# Also allows a per-item threshold: an expression over the item's ``support`` that every itemset
# containing the item must reach.
ItemThreshold = Threshold | Column


def resolve_min_support(min_support: int | Share, baskets: Baskets) -> int:
    """Convert a threshold to a basket count of at least 1, since only observed itemsets count."""
    return max(
        1,
        (
            min_support.of(baskets.count)
            if isinstance(min_support, Share)
            else min_support
        ),
    )


@dataclass(frozen=True)
class Measure:
    """A metric aggregated alongside support over the baskets that contain an itemset.

    ``value`` is an expression over a basket's key columns. ``combine`` is applied to partial
    results repeatedly, so it must be an aggregate like ``F.sum``, ``F.min``, ``F.max`` or
    ``F.bit_xor``.
    """

    name: str
    value: Column
    combine: Callable[[str], Column]


class AggregationSpec:
    """The aggregates to compute per ``by`` group: support and any additional measures."""

    def __init__(self, by: Sequence[str] = (), measures: Sequence[Measure] = ()):
        self.by = list(by)
        self.measures = list(measures)
        self.names = ["support", *(measure.name for measure in measures)]
        self.per_basket = [
            expr("1L AS support"),
            *(m.value.alias(m.name) for m in measures),
        ]
        self.totals = [
            expr("sum(support) AS support"),
            *(m.combine(m.name).alias(m.name) for m in measures),
        ]

    def total(self, partial_aggregates: DataFrame, *key: str) -> DataFrame:
        """Merge partial aggregates per group and ``key``."""
        return partial_aggregates.groupBy(*self.by, *key).agg(*self.totals)


def group_sizes(baskets: Baskets, by: Sequence[str]) -> DataFrame:
    """Count the ``baskets`` in each group."""
    return baskets.sizes().groupBy(*by).agg(expr("count(*) AS baskets"))


def group_thresholds(sizes: DataFrame, min_support: Share) -> StagedTable:
    """Add each group's ``min_support`` to the output of :func:`group_sizes`."""
    return stage(sizes.withColumn("min_support", min_support.of_column("baskets")))


def item_supports(
    baskets: Baskets, agg_spec: AggregationSpec | None = None
) -> DataFrame:
    """Compute total ``support`` and support from wide baskets (``wide_support``) per ``item``."""
    agg_spec = agg_spec or AggregationSpec()
    input_cols = [*agg_spec.by, *agg_spec.per_basket]
    item_rows = baskets.narrow.select(
        *input_cols, expr("0L AS wide_support"), expr("explode(items) AS item")
    )
    if baskets.wide is not None:
        item_rows = item_rows.union(baskets.wide.select(*input_cols, lit(1), "item"))
    return item_rows.groupBy(*agg_spec.by, "item").agg(
        *agg_spec.totals, expr("sum(wide_support) AS wide_support")
    )


def frequent_items(
    baskets: Baskets,
    min_support: ItemThreshold,
    agg_spec: AggregationSpec | None = None,
) -> StagedTable:
    """Return the :func:`item_supports` rows that meet their ``min_support``, with an ``item_id``.

    Numeric IDs are much cheaper to pair and count than strings.
    """
    agg_spec = agg_spec or AggregationSpec()
    if isinstance(min_support, Share) and agg_spec.by:
        min_support = group_thresholds(group_sizes(baskets, agg_spec.by), min_support)
    elif isinstance(min_support, int | Share):
        min_support = lit(resolve_min_support(min_support, baskets))
    elif isinstance(min_support, DataFrame):
        min_support = stage(min_support)
    return filter_frequent_items(
        item_supports(baskets, agg_spec), min_support, agg_spec.by
    )


def filter_frequent_items(
    items: DataFrame, min_support: StagedTable | Column, by: Sequence[str]
) -> StagedTable:
    """Filter precomputed item supports and assign IDs, as in :func:`frequent_items`."""
    if isinstance(min_support, StagedTable):
        items = join_staged_table(items, min_support.select(*by, "min_support"), by)
    else:
        items = items.withColumn("min_support", min_support.cast("long"))
    item_id = monotonically_increasing_id()
    return stage(
        items.where("support >= min_support").withColumn("item_id", item_id),
        least_narrow_support="coalesce(min(min_support - wide_support), 1)",
    )
