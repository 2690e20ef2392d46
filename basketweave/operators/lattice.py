"""A-Priori candidate generation and pruning as DataFrame operations.

The miner only generates candidates that occur in a basket. These operators also generate those
with zero support, for analysing the search space itself. Input itemsets may have mixed sizes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr

from basketweave.functions.itemsets import drop_one_subsets
from basketweave.operators.baskets import Baskets
from basketweave.operators.containment import count_supports
from basketweave.operators.mining import mine
from basketweave.operators.supports import item_supports
from basketweave.operators.tiling import generate_member_pairs
from basketweave.staging import checkpoint_reliably, shuffle_join


def generate_candidates(frequent: DataFrame) -> DataFrame:
    """Return the distinct ``items`` of size k + 1 that are the union of two input k-itemsets.

    The input itemsets must be distinct. ``survives`` indicates whether a candidate would pass
    :func:`prune_candidates`. This needs no extra join: a candidate passes if and only if every pair
    of its k-subsets generated it.
    """
    splits = frequent.select("items", expr("explode(items) AS item"))
    splits = splits.selectExpr("array_remove(items, item) AS shared", "item")
    unions = generate_member_pairs(splits, ["shared"], "item").selectExpr(
        "sort_array(concat(shared, array(first, second))) AS items"
    )
    return unions.groupBy("items").agg(
        expr("2 * count(*) = size(items) * (size(items) - 1) AS survives")
    )


def prune_candidates(candidates: DataFrame, frequent: DataFrame) -> DataFrame:
    """Return the ``items`` of candidate k-itemsets whose (k - 1)-subsets are all frequent."""
    subsets = candidates.select(
        "items", explode(drop_one_subsets("items")).alias("part")
    )
    infrequent_subsets = shuffle_join(
        subsets, frequent.selectExpr("items AS part"), ["part"], "left_anti"
    )
    return shuffle_join(
        candidates.select("items"), infrequent_subsets, ["items"], "left_anti"
    )


def mine_next_level(
    baskets: Baskets, frequent: DataFrame, min_support: int
) -> DataFrame:
    """Run one A-Priori iteration.

    Returns every candidate's ``items``, ``survives``, ``support`` and ``frequent``. Pruned
    candidates are not counted; their support is null.
    """
    candidates = checkpoint_reliably(generate_candidates(frequent))
    supports = count_supports(baskets, candidates.where("survives"), keep_absent=True)
    level = supports.unionByName(
        candidates.where("NOT survives"), allowMissingColumns=True
    )
    return level.withColumn("frequent", expr(f"survives AND support >= {min_support}"))


def negative_border(baskets: Baskets, min_support: int) -> DataFrame:
    """Return the infrequent ``items``, with ``support``, whose proper subsets are all frequent.

    As long as none of them reaches the threshold, no itemset outside the mined result can.
    """
    frequent = checkpoint_reliably(mine(baskets, min_support))
    candidates = generate_candidates(frequent).where("survives").select("items")
    infrequent_candidates = checkpoint_reliably(
        shuffle_join(candidates, frequent, ["items"], "left_anti")
    )
    infrequent_items = item_supports(baskets).where(f"support < {min_support}")
    return count_supports(baskets, infrequent_candidates, keep_absent=True).unionByName(
        infrequent_items.selectExpr("array(item) AS items", "support")
    )


def level_statistics(baskets: Baskets, min_support: int) -> DataFrame:
    """Return candidate counts per ``set_size``: ``formed``, ``after_pruning``, ``frequent_sets``.

    Sizes range from 1 to the first size with no frequent itemset.
    """
    frequent = checkpoint_reliably(mine(baskets, min_support))

    def select_counts(
        df: DataFrame,
        size_sql: str,
        formed_sql: str,
        surviving_sql: str,
        frequent_sql: str,
    ) -> DataFrame:
        return df.selectExpr(
            f"bigint({size_sql}) AS set_size",
            f"bigint({formed_sql}) AS formed",
            f"bigint({surviving_sql}) AS after_pruning",
            f"bigint({frequent_sql}) AS frequent_sets",
        )

    # Every pair of frequent items survives pruning, so count the largest level as n choose 2.
    singletons = frequent.where("size(items) = 1")
    pair_count_sql = "count(*) * (count(*) - 1) div 2"
    larger_candidates = generate_candidates(frequent.where("size(items) >= 2"))
    partial_counts = (
        select_counts(item_supports(baskets), "1", "count(*)", "count(*)", "0")
        .union(
            select_counts(singletons, "2", pair_count_sql, pair_count_sql, "0").where(
                "formed > 0"
            )
        )
        .union(select_counts(larger_candidates, "size(items)", "1", "survives", "0"))
        .union(select_counts(frequent, "size(items)", "0", "0", "1"))
        .union(select_counts(frequent, "size(items) + 1", "0", "0", "0"))
    )
    totals = (
        F.sum(name).alias(name) for name in ("formed", "after_pruning", "frequent_sets")
    )
    return partial_counts.groupBy("set_size").agg(*totals)
