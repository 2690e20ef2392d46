"""Itemset mining with cohesion (all-confidence) and taxonomy constraints."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, greatest, lit

from basketweave.functions.arithmetic import ceil_div
from basketweave.operators.baskets import Baskets
from basketweave.operators.mining import Miner, mine
from basketweave.operators.supports import Share, AggregationSpec, item_supports
from basketweave.staging import shuffle_join


def mine_cohesive(
    baskets: Baskets, min_support: int, min_cohesion: Fraction
) -> DataFrame:
    """Mine cohesive sets of two or more ``items``, with their ``support`` and ``cohesion``.

    Cohesion (all-confidence) is an itemset's support divided by that of its most frequent item.
    ``min_cohesion`` implies a per-item support threshold, so a low ``min_support`` stays cheap.
    """
    numerator, denominator = min_cohesion.as_integer_ratio()
    threshold = greatest(
        lit(min_support), ceil_div(col("support") * numerator, denominator)
    )
    itemset_items = (
        Miner(AggregationSpec()).run(baskets, threshold).where("size(items) >= 2")
    )
    itemset_items = itemset_items.withColumn("item", explode("items"))
    singleton_supports = item_supports(baskets).selectExpr(
        "item", "support AS item_support"
    )
    return (
        shuffle_join(itemset_items, singleton_supports, ["item"])
        .groupBy("items", "support")
        .agg(expr("max(item_support) AS most_common"))
        .where(f"support * {denominator} >= most_common * {numerator}")
        .selectExpr("items", "support", "support / most_common AS cohesion")
    )


def mine_with_taxonomy(
    df: DataFrame,
    key: list[str],
    item_col: str,
    parent_col: str,
    min_support: int | Share,
) -> DataFrame:
    """Mine frequent ``items``, with ``support``, over both items and their taxonomy parents.

    Each row adds its item and, if not null, its parent to the basket. Itemsets that contain both an
    item and its own parent are redundant and are pruned during the search. Ids must not contain
    commas, and parent ids must not overlap with item ids.
    """
    # Encode items as "item,parent" so that redundancy can be checked without a taxonomy lookup.
    labels_expr = f"array(concat_ws(',', `{item_col}`, `{parent_col}`), `{parent_col}`)"
    item_rows = df.dropna(subset=[item_col]).select(
        *key, expr(f"explode({labels_expr}) AS label")
    )
    is_redundant = """
        exists(items, label -> contains(label, ',')
                               AND array_contains(items, substring_index(label, ',', -1)))
    """
    frequent_itemsets = mine(
        Baskets.from_rows(item_rows, key, "label"),
        min_support,
        keep=~expr(is_redundant),
    )
    return frequent_itemsets.selectExpr(
        "sort_array(transform(items, label -> substring_index(label, ',', 1))) AS items",
        "support",
    )
