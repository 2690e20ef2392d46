"""High-utility itemset mining: itemsets whose total value, such as price paid, meets a threshold.

Utility can increase as an itemset grows, so the search prunes with anti-monotone upper bounds.
Items and pairs are bounded by their transaction-weighted utility, the total value of their baskets
(Liu et al., 2005). Beyond pairs, each basket is projected to a ``prefix`` and a ``tail`` of items
that can still extend it, and two bounds apply (Zida et al., 2015). An item stays in a prefix's
tails only if its local utility (prefix plus full tails) meets the threshold, and it starts a longer
prefix only if its subtree utility (that prefix plus the items after it) does. Items are ordered by
descending value, so a high-value item never inflates the bound of a low-value prefix. Prefixes and
tails encode each item as its ``rank`` in that order.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    greatest,
    least,
    monotonically_increasing_id,
)

from basketweave.operators.baskets import Baskets
from basketweave.operators.containment import containing
from basketweave.operators.mining import mine
from basketweave.operators.supports import Measure
from basketweave.staging import StagedTable, join_staged_table, stage, written


def mine_high_utility(baskets: Baskets, min_support: int, min_value: int) -> DataFrame:
    """Return frequent itemsets whose values total at least ``min_value`` in baskets containing them.

    Item values must be positive integers. Returns ``items``, ``support`` and the total as ``value``.
    Baskets built with ``materialise=False`` are cheaper to mine, as their pairs are not shuffled.
    """
    with _persist_partitioned(baskets) as persisted:
        ranked_items = _rank_items(persisted, min_support)
        pairs = _promising_pairs(persisted, min_support, min_value)
        for side in (0, 1):
            ranks = ranked_items.select("item", expr(f"rank AS rank_{side}"))
            pairs = join_staged_table(
                pairs.withColumn("item", col("items")[side]), ranks, ["item"]
            )
        frontier = written(
            _initial_frontier(containing(persisted, pairs.drop("item")), persisted.key)
        )

    levels = [ranked_items.df.selectExpr("array(rank) AS ranks", "support", "value")]
    is_promising = f"support >= {min_support} AND whole >= {min_value}"
    can_extend = f"onward >= {min_value} AND onward > value"
    while True:
        extensions = stage(_evaluate_extensions(frontier).where(is_promising))
        levels.append(
            extensions.df.selectExpr("array_append(prefix, item)", "support", "value")
        )
        branches = extensions.df.groupBy("prefix").agg(
            expr("collect_list(item) AS open"),
            expr(f"collect_list(item) FILTER (WHERE {can_extend}) AS heads"),
        )
        branches = stage(branches.where("size(open) >= 2 AND size(heads) > 0"))
        if not branches.rows:
            return _decode_ranks(
                reduce(DataFrame.union, levels).where(f"value >= {min_value}"),
                ranked_items,
            )
        frontier = written(_descend(join_staged_table(frontier, branches, ["prefix"])))


def _sum(array_expr: str) -> str:
    return f"aggregate({array_expr}, 0L, (total, value) -> total + value)"


@contextmanager
def _persist_partitioned(baskets: Baskets) -> Iterator[Baskets]:
    """Temporarily persist the baskets to executor disk, unless they are already materialised.

    Unlike a checkpoint, persisting preserves the partitioning by basket key, so derived rows can be
    grouped by basket without a shuffle. Lost partitions are recomputed from lineage.
    """
    if (
        baskets.pair_rows is not None
        or baskets.narrow.storageLevel != StorageLevel.NONE
    ):
        yield baskets
        return
    narrow = baskets.narrow.persist(StorageLevel.DISK_ONLY)
    try:
        (pair_rows,) = narrow.selectExpr("sum(size(items) * size(items)) / 2").first()
        yield Baskets(baskets.key, narrow, baskets.wide, pair_rows)
    finally:
        narrow.unpersist()


def _rank_items(baskets: Baskets, min_support: int) -> StagedTable:
    """Return each frequent ``item`` with ``support``, ``value`` and ``rank`` by descending value."""
    basket_items = baskets.narrow.selectExpr(
        "inline(arrays_zip(items, values)) AS (item, value)"
    )
    if baskets.wide is not None:
        basket_items = basket_items.union(baskets.wide.select("item", "value"))
    aggregates = [expr("count(*) AS support"), expr("sum(value) AS value")]
    frequent = (
        basket_items.groupBy("item").agg(*aggregates).where(f"support >= {min_support}")
    )
    ordered = frequent.orderBy(desc("value"), "item")
    return stage(ordered.withColumn("rank", monotonically_increasing_id()))


def _decode_ranks(itemsets: DataFrame, ranked_items: StagedTable) -> DataFrame:
    """Map the ``ranks`` of each itemset back to its ``items``."""
    exploded = itemsets.withColumn("rank", explode("ranks"))
    return (
        join_staged_table(exploded, ranked_items.select("rank", "item"), ["rank"])
        .groupBy("ranks", "support", "value")
        .agg(expr("sort_array(collect_list(item)) AS items"))
        .select("items", "support", "value")
    )


def _promising_pairs(baskets: Baskets, min_support: int, min_value: int) -> DataFrame:
    narrow = baskets.narrow.withColumn("worth", expr(_sum("values")))
    wide = baskets.wide
    if wide is not None:
        basket_totals = wide.groupBy(*baskets.key).agg(expr("sum(value) AS worth"))
        wide = join_staged_table(wide, stage(basket_totals), baskets.key)
    candidates = mine(
        Baskets([*baskets.key, "worth"], narrow, wide, baskets.pair_rows),
        min_support,
        measures=[Measure("bound", col("worth"), F.sum)],
        keep=col("bound") >= min_value,
        max_size=2,
    )
    return candidates.where("size(items) = 2").select("items")


def _initial_frontier(matches: DataFrame, key: list[str]) -> DataFrame:
    """Project baskets to a one-item ``prefix``, its value and a ``tail`` of later paired items."""
    pair = [
        expr(f"struct(rank_{side} AS item, values[{side}] AS value)") for side in (0, 1)
    ]
    return (
        matches.select(
            *key, least(*pair).alias("head"), greatest(*pair).alias("partner")
        )
        .groupBy(*key, "head")
        .agg(expr("sort_array(collect_list(partner)) AS tail"))
        .selectExpr("array(head.item) AS prefix", "head.value AS earned", "tail")
    )


def _evaluate_extensions(frontier: DataFrame) -> DataFrame:
    """Compute ``support``, ``value`` and both upper bounds for each prefix and tail item.

    ``whole`` is the local utility and ``onward`` is the subtree utility.
    """
    local_utility = f"earned + {_sum('tail.value')} AS whole"
    extensions = frontier.selectExpr("*", "tail.value AS values", local_utility)
    extensions = extensions.selectExpr("*", "posexplode(tail) AS (position, next)")
    return extensions.groupBy("prefix", expr("next.item AS item")).agg(
        expr("count(*) AS support"),
        expr("sum(earned + next.value) AS value"),
        expr("sum(whole) AS whole"),
        expr(
            f"sum(earned + {_sum('slice(values, position + 1, size(values))')}) AS onward"
        ),
    )


def _descend(frontier: DataFrame) -> DataFrame:
    """Filter each tail to the items in ``open``, and extend the prefix by each item in ``heads``."""
    return (
        frontier.withColumn(
            "tail", expr("filter(tail, next -> array_contains(open, next.item))")
        )
        .selectExpr("*", "posexplode(tail) AS (position, next)")
        .where("position + 1 < size(tail) AND array_contains(heads, next.item)")
        .selectExpr(
            "array_append(prefix, next.item) AS prefix",
            "earned + next.value AS earned",
            "slice(tail, position + 2, size(tail)) AS tail",
        )
    )
