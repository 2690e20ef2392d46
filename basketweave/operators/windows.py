"""Frequent pairs over sliding date windows, aggregated from daily counts.

A *daily counts* row has the day, ``first``, ``second`` and ``support``. It counts a pair, an item
if ``second`` is null, or baskets if both are null. Rows with the same key are additive.
A day's pair counts are only needed for items that are frequent in some window containing that day.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, date_add, date_sub, explode, expr, lit

from basketweave.operators.baskets import Baskets
from basketweave.operators.pairs import canonicalize_pairs, finalize_pair_supports
from basketweave.operators.supports import (
    Share,
    AggregationSpec,
    group_sizes,
    group_thresholds,
    item_supports,
    filter_frequent_items,
)
from basketweave.staging import StagedTable, join_staged_table

_WINDOW_KEY = ["window_start"]


def window_starts(day_col: str, num_days: int) -> Column:
    """Explode ``day_col`` into the start dates of all windows of ``num_days`` that contain it."""
    return explode(array(*(date_sub(day_col, offset) for offset in range(num_days))))


def window_days(num_days: int) -> Column:
    """Explode the window of ``num_days`` that begins on ``window_start`` into its dates."""
    return explode(
        array(*(date_add("window_start", offset) for offset in range(num_days)))
    )


def compute_daily_deltas(
    basket_items: DataFrame, key: Sequence[str], day_col: str
) -> DataFrame:
    """Compute the deltas to the daily item and basket counts from changed baskets.

    ``basket_items`` has the same schema as for ``compute_pair_deltas``, the equivalent for pairs.
    """
    item_deltas = basket_items.groupBy(day_col, expr("item AS first"))
    item_deltas = item_deltas.agg(expr("sum(int(after) - int(before)) AS support"))
    basket_deltas = basket_items.groupBy(*key).agg(
        expr("int(some(after)) - int(some(before)) AS change")
    )
    basket_deltas = basket_deltas.groupBy(day_col).agg(expr("sum(change) AS support"))
    deltas = item_deltas.unionByName(basket_deltas, allowMissingColumns=True).where(
        "support != 0"
    )
    return deltas.withColumn("second", lit(None).cast("string"))


def frequent_window_items(
    daily_counts: DataFrame,
    wide: Baskets,
    day_col: str,
    num_days: int,
    windows: StagedTable,
    min_support: Share,
) -> tuple[StagedTable, StagedTable]:
    """Return the frequent items and support threshold for each ``window_start`` in ``windows``.

    ``daily_counts`` must exclude the ``wide`` baskets.
    """
    basket_counts = group_sizes(wide, [day_col]).union(
        daily_counts.where("first IS NULL").select(day_col, "support")
    )
    basket_counts = _sum_per_window(
        basket_counts, day_col, num_days, windows, [], "baskets"
    )
    thresholds = group_thresholds(basket_counts, min_support)
    item_counts = daily_counts.where("first IS NOT NULL AND second IS NULL")
    item_counts = item_counts.select(day_col, "first", "support", lit(0))
    supports = item_supports(wide, AggregationSpec([day_col])).union(item_counts)
    supports = _sum_per_window(
        supports, day_col, num_days, windows, ["item"], "support", "wide_support"
    )
    return filter_frequent_items(supports, thresholds, _WINDOW_KEY), thresholds


def frequent_window_pairs(
    daily_counts: DataFrame,
    wide: Baskets,
    day_col: str,
    num_days: int,
    items: StagedTable,
    thresholds: StagedTable,
) -> DataFrame:
    """Return the frequent pairs and ``baskets`` count per window of :func:`frequent_window_items`.

    ``daily_counts`` must exclude the ``wide`` baskets, which are only checked for candidate pairs.
    """
    # The daily counts store unencoded items, so use each item as its own id.
    items = items.view(items.df.withColumn("item_id", col("item")))
    for side in ("first", "second"):
        frequent = items.view(items.df.selectExpr(f"item AS {side}").distinct())
        daily_counts = join_staged_table(daily_counts, frequent, [side], "left_semi")
    # A pair has few rows per day, so repartition by pair before exploding them into windows.
    daily_counts = daily_counts.repartition("first", "second")
    windows = thresholds.select(*_WINDOW_KEY)
    partial_supports = _sum_per_window(
        daily_counts, day_col, num_days, windows, ["first", "second"], "support"
    )
    wide = wide.labelled("window_start", window_starts(day_col, num_days))
    pairs = finalize_pair_supports(
        partial_supports, wide, items, AggregationSpec(_WINDOW_KEY)
    )
    return join_staged_table(
        canonicalize_pairs(pairs, _WINDOW_KEY), thresholds, _WINDOW_KEY
    ).drop("min_support")


def _sum_per_window(
    daily_counts: DataFrame,
    day_col: str,
    num_days: int,
    windows: StagedTable,
    key: list[str],
    *sum_cols: str,
) -> DataFrame:
    exploded = daily_counts.withColumn("window_start", window_starts(day_col, num_days))
    matched = join_staged_table(exploded, windows, _WINDOW_KEY, "left_semi")
    return matched.groupBy(*_WINDOW_KEY, *key).agg(
        *(F.sum(name).alias(name) for name in sum_cols)
    )
