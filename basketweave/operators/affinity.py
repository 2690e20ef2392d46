"""Measures of positive and negative association between pairs of items."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, greatest, sqrt, try_divide, when

from basketweave.functions.arithmetic import ceil_div, to_exact_decimal
from basketweave.operators.baskets import Baskets
from basketweave.operators.containment import count_supports
from basketweave.operators.pairs import frequent_pairs
from basketweave.operators.supports import item_supports
from basketweave.staging import checkpoint_reliably, join_staged_table, stage


def with_affinity(pairs: DataFrame, basket_count: int) -> DataFrame:
    """Add ``lift``, ``jaccard`` and ``phi`` to the result of ``frequent_pairs``.

    ``phi`` is null if either item is in every basket.
    """
    support_ab, support_a, support_b = (
        col(name).cast("double") for name in ("support", "support_a", "support_b")
    )
    phi_numerator = to_exact_decimal("support") * to_exact_decimal(
        basket_count
    ) - to_exact_decimal("support_a") * to_exact_decimal("support_b")
    phi_denominator = sqrt(
        support_a * support_b * (basket_count - support_a) * (basket_count - support_b)
    )
    return pairs.withColumns(
        {
            "lift": support_ab * basket_count / (support_a * support_b),
            "jaccard": support_ab / (support_a + support_b - support_ab),
            "phi": try_divide(phi_numerator.cast("double"), phi_denominator),
        }
    )


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Emit each pair in both directions.

    Returns ``item``, ``other``, ``item_support``, ``other_support`` and ``support``.
    """
    stack_expr = """
        stack(2, item_a, item_b, support_a, support_b, item_b, item_a, support_b, support_a)
        AS (item, other, item_support, other_support)
    """
    return pairs.selectExpr(stack_expr, "support")


def find_similar_items(
    baskets: Baskets, min_jaccard: Fraction, min_support: int = 1
) -> DataFrame:
    """Find all item pairs with an exact Jaccard similarity of at least ``min_jaccard``.

    Both items must meet ``min_support``. Returns the columns of ``frequent_pairs`` plus
    ``jaccard``. The similarity threshold implies a minimum overlap for each item. Using it as the
    item's support threshold prunes the item from pair generation in the widest baskets.
    """
    numerator, denominator = min_jaccard.as_integer_ratio()
    support = col("support")
    min_overlap = greatest(
        ceil_div(support * numerator, denominator),
        ceil_div((support + min_support) * numerator, numerator + denominator),
    )
    threshold = when(support >= min_support, min_overlap).otherwise(min_support)
    union_size = "(support_a + support_b - support)"
    return (
        frequent_pairs(baskets, threshold)
        .where(f"support * {denominator} >= {union_size} * {numerator}")
        .withColumn("jaccard", expr(f"support / {union_size}"))
    )


def find_negatively_associated_pairs(
    baskets: Baskets, item_classes: DataFrame, min_expected: int, times_rarer: int
) -> DataFrame:
    """Find same-class pairs whose support is at most ``1 / times_rarer`` of the expected support.

    ``item_classes`` maps each ``item`` to one ``item_class``. Returns that class, the pair's
    ``items``, its ``support`` (often 0) and its ``expected`` support under independence, which is
    at least ``min_expected``.
    """
    min_support_product = min_expected * baskets.count
    classified_items = stage(
        join_staged_table(
            item_supports(baskets), stage(item_classes.dropna()), ["item"]
        )
    )
    item_struct = "struct(support, item)"

    # Bucket supports by powers of two and join each item only to tiers that can reach min_expected.
    min_tier = f"length(bin(greatest(support, {min_support_product} div support)))"
    max_tier = baskets.count.bit_length()
    less_frequent = classified_items.df.where(f"{min_tier} <= {max_tier}").selectExpr(
        "item_class",
        f"{item_struct} AS rarer",
        f"explode(sequence({min_tier}, {max_tier})) AS tier",
    )
    more_frequent = classified_items.select(
        "item_class",
        expr(f"{item_struct} AS commoner"),
        expr("length(bin(support)) AS tier"),
    )
    pairs = join_staged_table(
        less_frequent, more_frequent, ["item_class", "tier"]
    ).where("rarer < commoner")
    pairs = pairs.select(
        "item_class",
        expr("sort_array(array(rarer.item, commoner.item)) AS items"),
        (
            to_exact_decimal("rarer.support") * to_exact_decimal("commoner.support")
        ).alias("chance"),
    )
    candidates = checkpoint_reliably(pairs.where(col("chance") >= min_support_product))
    scaled_support = to_exact_decimal(col("support") * times_rarer) * to_exact_decimal(
        baskets.count
    )
    return (
        count_supports(baskets, candidates, keep_absent=True)
        .where(scaled_support <= col("chance"))
        .withColumn("expected", expr(f"double(chance) / {baskets.count}"))
        .drop("chance")
    )
