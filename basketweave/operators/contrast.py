"""Contrast mining: compare itemset support across groups of baskets."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import add_months, col, expr, trunc

from basketweave.functions.arithmetic import to_exact_decimal
from basketweave.operators.baskets import Baskets
from basketweave.operators.containment import count_supports
from basketweave.operators.mining import mine
from basketweave.operators.supports import Share, group_sizes, group_thresholds
from basketweave.staging import checkpoint_reliably, join_staged_table, stage


def mine_against_total(
    baskets: Baskets, group_col: str, min_support: Share
) -> DataFrame:
    """Mine each group's frequent ``items`` with ``support``, ``baskets`` and ``total_support``.

    ``total_support`` covers all groups, including those in which the itemset is not frequent.
    """
    thresholds = group_thresholds(group_sizes(baskets, [group_col]), min_support)
    group_itemsets = checkpoint_reliably(mine(baskets, thresholds, by=[group_col]))
    total_supports = stage(
        count_supports(baskets, group_itemsets.select("items")).toDF(
            "items", "total_support"
        )
    )
    return join_staged_table(
        join_staged_table(group_itemsets, total_supports, ["items"]),
        thresholds.select(group_col, "baskets"),
        [group_col],
    )


def mine_emerging(
    baskets: Baskets, date_col: str, min_support: Share, min_growth: int
) -> DataFrame:
    """Mine itemsets whose relative support grew at least ``min_growth``-fold month over month.

    Returns the later calendar month's ``month_start``, its frequent ``items``, their ``support``,
    the exact ``previous_support`` and the ``growth`` in relative support, which is null for an
    itemset absent from the previous month.
    """
    monthly_baskets = baskets.labelled("month_start", trunc(date_col, "month"))
    monthly_counts = stage(group_sizes(monthly_baskets, ["month_start"]))
    previous_counts = monthly_counts.select(
        expr("add_months(month_start, 1) AS month_start"),
        expr("baskets AS previous_baskets"),
    )
    thresholds = group_thresholds(
        join_staged_table(monthly_counts.df, previous_counts, ["month_start"]),
        min_support,
    )
    frequent_itemsets = checkpoint_reliably(
        mine(monthly_baskets, thresholds, by=["month_start"])
    )

    previous_month_baskets = baskets.labelled(
        "month_start", add_months(trunc(date_col, "month"), 1)
    )
    supports = count_supports(
        previous_month_baskets,
        frequent_itemsets.withColumnRenamed("support", "later"),
        by=["month_start"],
        keep_absent=True,
    )
    scaled_current = to_exact_decimal("later") * to_exact_decimal("previous_baskets")
    scaled_previous = to_exact_decimal(col("support") * min_growth) * to_exact_decimal(
        "baskets"
    )
    return (
        join_staged_table(supports, thresholds, ["month_start"])
        .where(scaled_current >= scaled_previous)
        .selectExpr(
            "month_start",
            "items",
            "later AS support",
            "support AS previous_support",
            "try_divide(later / baskets, support / previous_baskets) AS growth",
        )
    )
