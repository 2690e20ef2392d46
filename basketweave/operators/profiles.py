"""Profiling statistics for choosing size and support thresholds.

Two operators run a window over an entire histogram of counts. This is safe: ``n`` distinct positive
counts sum to at least ``n * n / 2``, so a trillion rows produce under 1.5 million histogram rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, expr, lit

from basketweave.operators.baskets import Baskets
from basketweave.operators.containment import containing
from basketweave.operators.mining import mine
from basketweave.operators.pairs import frequent_pairs
from basketweave.operators.supports import Share, item_supports
from basketweave.staging import checkpoint_reliably


def size_profile(baskets: Baskets) -> DataFrame:
    """Compute the distribution of basket sizes.

    Returns, per ``basket_size``, the number of ``baskets``, the number of larger baskets
    (``baskets_above``) and the number of distinct items in those larger baskets (``items_above``).
    """
    item_rows = baskets.narrow.withColumn("basket_size", expr("bigint(size(items))"))
    item_rows = item_rows.selectExpr("basket_size", "explode(items) AS item")
    if baskets.wide is not None:
        item_rows = item_rows.union(
            baskets.sized_wide_cells().select("basket_size", "item")
        )
    # An item counts towards items_above for every size smaller than its largest basket.
    max_size_per_item = item_rows.groupBy("item").agg(
        expr("max(basket_size) AS basket_size")
    )
    histogram = (
        baskets.sizes()
        .selectExpr("basket_size", "1L AS baskets", "0L AS items")
        .union(max_size_per_item.selectExpr("basket_size", "0L", "1L"))
        .groupBy("basket_size")
        .agg(expr("sum(baskets) AS baskets"), expr("sum(items) AS items"))
    )
    size_desc_window = Window.orderBy(desc("basket_size"))
    return histogram.select(
        "basket_size",
        "baskets",
        (F.sum("baskets").over(size_desc_window) - col("baskets")).alias(
            "baskets_above"
        ),
        (F.sum("items").over(size_desc_window) - col("items")).alias("items_above"),
    )


def sweep_thresholds(baskets: Baskets, shares: Sequence[Share]) -> DataFrame:
    """Evaluate several support thresholds with a single mining run at the lowest one.

    Returns, per share's ``one_in`` and per ``set_size``: ``min_support``, the number of
    ``itemsets`` and the number of baskets containing at least one of them (``baskets_covered``).
    """
    thresholds = {share.one_in: share.of(baskets.count) for share in shares}
    itemsets = checkpoint_reliably(mine(baskets, min(thresholds.values())))
    itemsets = itemsets.withColumn("set_size", expr("bigint(size(items))"))
    # A basket is covered at every threshold up to the support of its most frequent itemset.
    max_support_per_basket = (
        containing(baskets, itemsets)
        .groupBy(*baskets.key, "set_size")
        .agg(expr("max(support) AS support"))
    )
    thresholds_sql = ", ".join(
        f"struct({one_in}L, {min_support}L)"
        for one_in, min_support in thresholds.items()
    )
    return (
        itemsets.selectExpr("set_size", "support", "1L AS itemsets", "0L AS baskets")
        .union(max_support_per_basket.selectExpr("set_size", "support", "0L", "1L"))
        .selectExpr("*", f"inline(array({thresholds_sql})) AS (one_in, min_support)")
        .where("support >= min_support")
        .groupBy("one_in", "set_size", "min_support")
        .agg(expr("sum(itemsets) AS itemsets"), expr("sum(baskets) AS baskets_covered"))
    )


def support_quantiles(baskets: Baskets, per_milles: Sequence[int]) -> DataFrame:
    """Compute exact support quantiles for all items and for all observed pairs.

    Returns ``set_size``, ``per_mille``, ``set_count`` and ``support_at``. Most pairs occur only
    once and are never materialised. Their count is derived by subtracting the occurrences of
    repeated pairs from the total pair occurrences across all baskets.
    """
    single_items = item_supports(baskets).selectExpr(
        "1L AS set_size", "support", "1L AS sets"
    )
    repeated_pairs = frequent_pairs(baskets, 2).selectExpr(
        "2L", "stack(2, support, 1L, 1L, -support)"
    )
    pair_occurrences = baskets.sizes().selectExpr(
        "2L", "1L", "basket_size * (basket_size - 1) div 2"
    )
    histogram = (
        single_items.union(repeated_pairs)
        .union(pair_occurrences)
        .groupBy("set_size", "support")
        .agg(expr("sum(sets) AS sets"))
        .where("sets > 0")
    )
    set_size_window = Window.partitionBy("set_size")
    return (
        histogram.withColumns(
            {
                "set_count": F.sum("sets").over(set_size_window),
                "up_to_here": F.sum("sets").over(set_size_window.orderBy("support")),
            }
        )
        .withColumn("per_mille", explode(lit(list(per_milles)).cast("array<bigint>")))
        .where("up_to_here * 1000 >= per_mille * set_count")
        .groupBy("set_size", "per_mille", "set_count")
        .agg(expr("min(support) AS support_at"))
    )
