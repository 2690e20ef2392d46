"""Top-k frequent itemset mining without a minimum support threshold.

When itemsets of one size are ranked by support and then by ids, an itemset never ranks ahead of its
own prefix. Once any ``count`` itemsets are known, only prefixes that rank ahead of the last one need
to be extended. This also holds for ties, which avoids enumerating every subset of a huge basket.
"""

from collections.abc import Callable
from itertools import combinations

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, desc, expr, lit

from basketweave.functions.itemsets import itemset_sort_keys
from basketweave.operators.baskets import Baskets
from basketweave.operators.containment import count_supports
from basketweave.operators.supports import item_supports
from basketweave.operators.tiling import skew_join
from basketweave.sources.tables import create_literal_df
from basketweave.staging import StagedTable, join_staged_table, stage

# Beam width multiplier, applied when a search returns too few itemsets.
_BEAM_GROWTH = 8


def mine_top_k(baskets: Baskets, count: int, min_size: int) -> DataFrame:
    """Return the ``count`` most frequent itemsets with at least ``min_size`` items.

    The result has the columns ``place`` (rank), ``items`` and ``support``. Ties are broken by
    smaller size, then by ids. An itemset ranks after all its subsets, so the top itemsets of exactly
    ``min_size`` are mined first, leaving only a few larger candidates to count. No more than
    ``count`` rows are collected at a time.
    """
    top_rows = _mine_top_k_of_size(baskets.larger_than(min_size - 1), count, min_size)
    spark = baskets.narrow.sparkSession
    if supersets := _candidate_supersets({tuple(row.items) for row in top_rows}):
        candidates = create_literal_df(
            spark, [(items,) for items in supersets], "items ARRAY<STRING>"
        )
        supports = count_supports(baskets, candidates)
        top_rows += supports.orderBy(desc("support"), *itemset_sort_keys()).take(count)
    top_rows.sort(key=lambda row: (-row.support, len(row.items), row.items))
    return create_literal_df(
        spark,
        [(rank, *row) for rank, row in enumerate(top_rows[:count], start=1)],
        "place BIGINT, items ARRAY<STRING>, support BIGINT",
    )


def _mine_top_k_of_size(baskets: Baskets, count: int, size: int) -> list[Row]:
    """Return the top ``count`` itemsets of ``size``, using beam search to bound one exact search."""
    singletons = stage(
        item_supports(baskets).selectExpr("array(item) AS items", "support")
    )
    beam_width = 2 * count
    while True:
        top_rows, pruned_bounds = _beam_search(
            baskets, singletons.df, count, size, beam_width
        )
        if not pruned_bounds or len(top_rows) == count:
            break
        beam_width *= _BEAM_GROWTH
    if all(_rank_key(row) > _rank_key(top_rows[-1]) for row in pruned_bounds):
        return top_rows

    support, cutoff = col("support"), top_rows[-1]
    wins_tie = (support == cutoff.support) & (col("items") <= lit(cutoff.items))
    meets_cutoff = (support > cutoff.support) | wins_tie
    items = singletons.where(support >= cutoff.support)
    return _ranked(
        _extend_prefixes(baskets, items, size, lambda df: stage(df.where(meets_cutoff)))
    ).take(count)


def _beam_search(
    baskets: Baskets, singletons: DataFrame, count: int, size: int, beam_width: int
) -> tuple[list[Row], list[Row]]:
    """Search with at most ``beam_width`` prefixes per level.

    Returns the top itemsets found and, for each pruning step, a bound on the itemsets it discarded.
    """
    pruned_bounds = []

    def prune_to_beam(itemsets: DataFrame) -> StagedTable:
        beam = stage(
            _ranked(itemsets).limit(beam_width),
            last="max(struct(-support AS negated, items))",
        )
        if beam.rows == beam_width:
            cutoff = beam.metrics["last"]
            pruned_bounds.append(Row(items=cutoff["items"], support=-cutoff["negated"]))
        return beam

    items = prune_to_beam(singletons)
    # A pruned item could have extended any prefix, so only its support is a valid bound.
    pruned_bounds[:] = [Row(items=[], support=row.support) for row in pruned_bounds]
    return (
        _ranked(_extend_prefixes(baskets, items, size, prune_to_beam)).take(count),
        pruned_bounds,
    )


def _extend_prefixes(
    baskets: Baskets,
    singletons: StagedTable,
    size: int,
    prune: Callable[[DataFrame], StagedTable],
) -> DataFrame:
    """Count itemsets of ``size`` built from ``singletons``, filtering prefixes with ``prune``."""
    baskets = baskets.restricted_to(singletons.select(expr("items[0] AS item")))
    key, wide = baskets.key, baskets.wide
    narrow = baskets.narrow.selectExpr(
        "items AS held", "posexplode(items) AS (position, item)"
    )
    narrow = narrow.selectExpr("array(item) AS items", "held", "position")
    if wide is not None:
        wide = wide.select(*key, expr("array(item) AS items"))

    supports = singletons.df
    for _ in range(size - 1):
        prefixes = prune(supports).select("items")
        explode_suffix = (
            "posexplode(slice(held, position + 2, size(held))) AS (step, item)"
        )
        narrow = join_staged_table(narrow, prefixes, ["items"], "left_semi").selectExpr(
            "*", explode_suffix
        )
        narrow = narrow.selectExpr(
            "array_append(items, item) AS items",
            "held",
            "position + step + 1 AS position",
        )
        occurrences = narrow.select("items")
        if wide is not None:
            wide = join_staged_table(wide, prefixes, ["items"], "left_semi")
            wide = skew_join(wide, baskets.wide_table, key).where(
                "item > element_at(items, -1)"
            )
            wide = wide.select(*key, expr("array_append(items, item) AS items"))
            occurrences = occurrences.union(wide.select("items"))
        supports = occurrences.groupBy("items").agg(expr("count(*) AS support"))
    return supports


def _ranked(itemsets: DataFrame) -> DataFrame:
    return itemsets.orderBy(desc("support"), "items")


def _rank_key(row: Row) -> tuple[int, list[str]]:
    return -row.support, row.items


def _candidate_supersets(level: set[tuple[str, ...]]) -> list[tuple[str, ...]]:
    """Return the larger itemsets whose k-item subsets are all among the k-itemsets in ``level``."""
    candidates: list[tuple[str, ...]] = []
    while level:
        joined = (
            a + b[-1:] for a, b in combinations(sorted(level), 2) if a[:-1] == b[:-1]
        )
        level = {
            items
            for items in joined
            if level.issuperset(combinations(items, len(items) - 1))
        }
        candidates += sorted(level)
    return candidates
