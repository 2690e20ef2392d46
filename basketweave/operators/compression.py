"""Compress baskets by merging duplicates or selecting a few itemsets that cover them."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    col,
    expr,
    lit,
    when,
)

from basketweave.operators.baskets import Baskets
from basketweave.operators.containment import ItemsetIndex
from basketweave.operators.supports import Share, frequent_items
from basketweave.sources.tables import create_literal_df
from basketweave.staging import (
    StagedTable,
    checkpoint_reliably,
    join_staged_table,
    stage,
)


def merge_baskets(baskets: Baskets, min_support: int | Share) -> DataFrame:
    """Drop infrequent items, then deduplicate baskets into ``items`` and a ``weight`` count.

    The support of a set of frequent items is the total weight of the rows that contain it.
    """
    return _merged(baskets.restricted_to(frequent_items(baskets, min_support)).arrays())


def greedy_cover(baskets: Baskets, candidates: DataFrame, picks: int) -> DataFrame:
    """Greedily select up to ``picks`` candidates, each covering the most uncovered cells.

    A cell is a (basket, item) pair. An itemset covers the cells of its items in every basket that
    contains the whole itemset. ``candidates`` has ``items`` and ``support``; the result adds
    ``place`` and ``new_cells``. Ties are broken by smaller itemset, then by item ids. After each
    selection, gains are updated using only the baskets that contain the selected itemset.
    """
    gains = _stage_with_best_candidate(
        candidates.selectExpr("items", "support", "support * size(items) AS gain")
    )
    index = ItemsetIndex(gains.df.select("items", "support"), baskets)
    candidate_items = gains.view(
        gains.df.selectExpr("explode(items) AS item").distinct()
    )
    baskets = baskets.restricted_to(candidate_items)
    weighted_baskets = checkpoint_reliably(_merged(baskets.narrow))

    selected = []
    while (best := gains.metrics["best"]) and len(selected) < picks:
        selected.append(best)
        if len(selected) < picks:
            decrements = _compute_gain_decrements(
                baskets,
                weighted_baskets,
                index,
                [candidate["items"] for candidate in selected],
            )
            grouped_gains = gains.df.union(decrements).groupBy("items", "support")
            gains = _stage_with_best_candidate(
                grouped_gains.agg(expr("sum(gain) AS gain")).where("gain > 0")
            )
    return create_literal_df(
        candidates.sparkSession,
        [
            (rank, *candidate.values())
            for rank, candidate in enumerate(selected, start=1)
        ],
        "place BIGINT, items ARRAY<STRING>, support BIGINT, new_cells BIGINT",
    )


def _merged(df: DataFrame) -> DataFrame:
    return df.groupBy("items").agg(expr("count(*) AS weight"))


def _stage_with_best_candidate(gains: DataFrame) -> StagedTable:
    sort_key = "struct(-gain, size(items), items)"
    return stage(gains, best=f"min_by(struct(items, support, gain), {sort_key})")


def _compute_gain_decrements(
    baskets: Baskets,
    weighted_baskets: DataFrame,
    index: ItemsetIndex,
    selected: list[list[str]],
) -> DataFrame:
    """Return negative gains for each candidate's cells newly covered by the latest selection."""

    def contains_itemset(itemset: list[str]) -> Column:
        return reduce(and_, (array_contains("items", item) for item in itemset))

    *previous, latest = selected
    newly_covered = lit(latest)
    for itemset in previous:
        if not set(itemset).isdisjoint(latest):
            already_covered = when(contains_itemset(itemset), lit(itemset)).otherwise(
                array()
            )
            newly_covered = array_except(newly_covered, already_covered)

    def find_affected_baskets(df: DataFrame) -> DataFrame:
        return df.where(contains_itemset(latest)).withColumn("fresh", newly_covered)

    def compute_decrements(affected_baskets: Baskets, weight_expr: str) -> DataFrame:
        decrement_expr = f"-{weight_expr} * size(array_intersect(items, fresh))"
        return index.matches(affected_baskets).selectExpr(
            "items", "support", decrement_expr
        )

    narrow_decrements = compute_decrements(
        Baskets(["weight", "fresh"], find_affected_baskets(weighted_baskets)), "weight"
    )
    if baskets.wide is None:
        return narrow_decrements
    # For wide baskets, collect only the items that belong to a selected itemset.
    grouped_items = baskets.wide.where(
        col("item").isin(*set().union(*selected))
    ).groupBy(*baskets.key)
    new_coverage = stage(
        find_affected_baskets(
            grouped_items.agg(expr("collect_list(item) AS items"))
        ).drop("items")
    )
    wide = Baskets.only_wide(
        join_staged_table(baskets.wide, new_coverage, baskets.key),
        [*baskets.key, "fresh"],
    )
    return narrow_decrements.union(compute_decrements(wide, "1"))
