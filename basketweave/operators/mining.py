"""Exact level-wise frequent-itemset mining using joins and aggregations.

Every itemset is enumerated from its rarest item, so hot items cause little skew. After items and
pairs are counted, the baskets are replaced by a *frontier*: for each frequent ``prefix``, the
``tail`` of items that may still extend it in a basket. A tail keeps only items that are frequent
together with the prefix (the A-Priori rule), which makes most tails identical, and identical tails
are aggregated into one weighted row before the shuffle. The frontier therefore scales with the
diversity of the baskets rather than their number, and deeper levels never rescan the baskets.

Each step counts one more level and splits every prefix into longer ones. As soon as the tails are
short enough, one aggregation over their subsets counts all remaining levels at once.

The extensions of a prefix, its *branch*, are stored in one row and only shrink as the prefix grows.
An item with too many extensions for one row is mined separately: its baskets are projected onto its
frequent partners to form a conditional database, and all of these are mined in one recursive run.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, concat, explode, expr, inline

from basketweave import limits
from basketweave.operators.baskets import Baskets
from basketweave.operators.pairs import count_pairs, match_wide_baskets
from basketweave.operators.supports import (
    ItemThreshold,
    Measure,
    AggregationSpec,
    Threshold,
    frequent_items,
)
from basketweave.staging import (
    StagedTable,
    checkpoint_reliably,
    join_staged_table,
    shuffle_join,
    repartition_for_output,
    stage,
    written,
)

logger = logging.getLogger(__name__)


def mine(
    baskets: Baskets,
    min_support: Threshold,
    *,
    by: Sequence[str] = (),
    measures: Sequence[Measure] = (),
    keep: Column | None = None,
    max_size: int | None = None,
) -> DataFrame:
    """Return all itemsets that occur in at least ``min_support`` baskets.

    Args:
        baskets: The baskets to mine.
        min_support: The inclusive threshold: a count, a fraction, or a table with one per group.
        by: Key columns to group by. Groups are mined independently, all in the same pass.
        measures: Additional aggregates to compute for each itemset.
        keep: A predicate on ``items``, ``support`` and the measures. It prunes the search, so it
            must be anti-monotone: if it holds for an itemset, it must hold for every subset.
        max_size: The maximum itemset size. By default there is no limit.

    Returns:
        The ``by`` columns, canonical ``items``, ``support`` and the measures.
    """
    return Miner(AggregationSpec(by, measures), keep, max_size).run(
        baskets, min_support
    )


@dataclass(frozen=True)
class MiningStep:
    """The itemsets found by one step and the frontier remaining after its ``level``.

    ``frontier`` is None when the search is complete. Each frontier row represents ``support``
    baskets that contain ``prefix`` and, of its ``choices`` possible extensions, exactly those in
    ``tail``. Single-item extensions of the prefix have already been emitted, so only tails of two
    or more items are kept.
    """

    found: DataFrame
    frontier: StagedTable | None
    level: int


def stage_frontier(df: DataFrame) -> StagedTable | None:
    """Materialise a frontier with cost estimates for the next level and all remaining levels."""
    frontier = stage(
        df,
        longest_tail="max(size(tail))",
        subsets="sum(pow(2, least(size(tail), 64)))",
        level_rows="sum(pow(size(tail), 2))",
    )
    return frontier if frontier.rows else None


class Miner:
    """Stepwise itemset miner. :func:`mine` runs all steps; a job may checkpoint after each one.

    ``heads`` lists the ``by`` columns whose item is added to every itemset when evaluating ``keep``.
    """

    def __init__(
        self,
        agg_spec: AggregationSpec,
        keep: Column | None = None,
        max_size: int | None = None,
        heads: Sequence[str] = (),
    ):
        if max_size is not None and max_size < 1:
            raise ValueError(f"max_size must be 1 or more, not {max_size}")
        self.tally = agg_spec
        self.by = agg_spec.by
        self.keep = keep
        self.max_size = max_size
        self.heads = list(heads)

    def run(self, baskets: Baskets, min_support: ItemThreshold) -> DataFrame:
        """Run all mining steps and return the union of their itemsets.

        Per-item thresholds are fully enforced on pairs. Larger itemsets are only guaranteed to meet
        the lowest threshold of their pairs, so the caller must filter them.
        """
        steps = [self.first_step(baskets, min_support)]
        while steps[-1].frontier is not None:
            steps.append(self.next_step(steps[-1].frontier, steps[-1].level))
        return reduce(DataFrame.union, (step.found for step in steps))

    def first_step(self, baskets: Baskets, min_support: ItemThreshold) -> MiningStep:
        """Count items and pairs, and build the initial frontier from the baskets."""
        items = frequent_items(baskets, min_support, self.tally)
        items = items.view(self._kept(items.df, "array(item)"))
        itemsets = self._itemsets(items.df, "array(item)")
        if self.max_size == 1 or not items.rows:
            return MiningStep(itemsets, None, 1)

        if self.by and not items.small:
            baskets = self._thinned(baskets, items)
        pairs = count_pairs(baskets, items, self.tally)
        if items.rows > limits.BRANCH_ITEMS:
            pairs = checkpoint_reliably(self._kept(pairs, "array(item, partner)"))
            high_fanout_items = self._crowded_items(pairs)
            if high_fanout_items.rows:
                itemsets = itemsets.union(
                    self._mine_apart(baskets, pairs, high_fanout_items)
                )
                pairs = join_staged_table(
                    pairs, high_fanout_items, [*self.by, "item"], "left_anti"
                )

        extensions = pairs.select(
            *self.by,
            *self.tally.names,
            "min_support",
            expr("array(item) AS prefix"),
            expr("partner AS item"),
            expr("item_support AS prefix_support"),
        )
        branches = stage(self._branches(extensions), longest="max(size(open))")
        step = self._descend(partial(self._project, baskets, items), branches, 2)
        return MiningStep(itemsets.union(step.found), step.frontier, step.level)

    def next_step(self, frontier: StagedTable, level: int) -> MiningStep:
        """Count the level after ``level``, or all remaining levels if the cost is comparable."""
        cost = frontier.metrics
        logger.info(
            "level %d left a frontier of %d rows: %s", level, frontier.rows, cost
        )
        budget = max(
            limits.FINISH_ROWS, limits.FINISH_LEVEL_MULTIPLE * cost["level_rows"]
        )
        if (
            cost["longest_tail"] <= limits.FINISH_TAIL_ITEMS
            and cost["subsets"] <= budget
        ):
            return MiningStep(
                self._finish(repartition_for_output(frontier, cost["subsets"])),
                None,
                level + 1,
            )
        return self._split(
            repartition_for_output(frontier, cost["level_rows"]), level + 1
        )

    def _implied_items(self) -> str:
        """Return SQL for the branch ``members`` that are added to the prefix without a search."""
        return "array()"

    def _counts_as_partner(self) -> str:
        """Return SQL for whether a frequent pair counts towards ``limits.BRANCH_ITEMS``."""
        return "true"

    def _thinned(self, baskets: Baskets, items: StagedTable) -> Baskets:
        """Prune narrow baskets to their group's frequent items, keeping those with two or more.

        Baskets are shuffled once as arrays, so later joins need not shuffle them item by item.
        Groups with too many frequent items for one row are not pruned.
        """
        item_counts = items.df.groupBy(*self.by).agg(expr("count(*) AS choices"))
        oversized_groups = stage(
            item_counts.where(f"choices > {limits.WIDE_BASKET_ITEMS}"),
            items="sum(choices)",
        )
        if oversized_groups.metrics["items"] == items.rows:
            return baskets
        items_by_group = (
            join_staged_table(items.df, oversized_groups, self.by, "left_anti")
            .groupBy(*self.by)
            .agg(expr("collect_list(item) AS _frequent"))
            .where("size(_frequent) >= 2")
            .unionByName(oversized_groups.df.select(*self.by), allowMissingColumns=True)
        )
        filtered_items = expr(
            "coalesce(array_intersect(items, _frequent), items) AS items"
        )
        joined = join_staged_table(
            baskets.narrow.where("size(items) >= 2"), stage(items_by_group), self.by
        )
        narrow = stage(
            joined.select(*baskets.key, filtered_items).where("size(items) >= 2"),
            pair_rows="sum(size(items) * size(items)) / 2",
        )
        return Baskets(
            baskets.key, narrow.df, baskets.wide, narrow.metrics["pair_rows"]
        )

    def _crowded_items(self, pairs: DataFrame) -> StagedTable:
        """Return each ``item`` with too many partners for a row, and their lowest ``min_support``."""
        partner_counts = pairs.groupBy(*self.by, "item").agg(
            expr("min(min_support) AS min_support"),
            expr(f"count_if({self._counts_as_partner()}) AS choices"),
        )
        return stage(
            partner_counts.where(f"choices > {limits.BRANCH_ITEMS}").drop("choices")
        )

    def _mine_apart(
        self, baskets: Baskets, pairs: DataFrame, high_fanout_items: StagedTable
    ) -> DataFrame:
        """Mine the itemsets of size two or more whose rarest item is in ``high_fanout_items``."""
        join_keys = [*self.by, "item"]
        partners = stage(
            join_staged_table(pairs, high_fanout_items, join_keys, "left_semi").select(
                *join_keys, "partner"
            )
        )
        cells = baskets.narrow.withColumn("item", explode("items"))
        cells = join_staged_table(cells, high_fanout_items, join_keys, "left_semi")
        cells = cells.select(*baskets.key, "item", expr("explode(items) AS partner"))
        cells = join_staged_table(cells, partners, [*join_keys, "partner"], "left_semi")
        if baskets.wide is not None:
            wide_cells = match_wide_baskets(partners.df, baskets, self.by)
            cells = cells.union(wide_cells.select(*cells.columns))

        head_col = f"_head_{len(self.heads)}"
        cells = checkpoint_reliably(cells.withColumnRenamed("item", head_col))
        miner = type(self)(
            AggregationSpec([*self.by, head_col], self.tally.measures),
            self.keep,
            self.max_size and self.max_size - 1,
            [*self.heads, head_col],
        )
        conditional_itemsets = miner.run(
            Baskets.from_rows(cells, [*baskets.key, head_col], "partner"),
            high_fanout_items.view(
                high_fanout_items.df.withColumnRenamed("item", head_col)
            ),
        )
        return self._itemsets(conditional_itemsets, f"array_append(items, {head_col})")

    def _branches(self, extensions: DataFrame) -> DataFrame:
        """Return one row per prefix, with its frequent extensions as ``members``, rarest first.

        ``stem`` is the prefix plus any implied items; ``open`` holds the remaining extensions.
        """
        member_fields = ", ".join(
            f"`{name}`" for name in ["support", "item", *self.tally.names[1:]]
        )
        return (
            self._kept(extensions, "array_append(prefix, item)")
            .groupBy(*self.by, "prefix")
            .agg(
                expr("min(min_support) AS min_support"),
                expr("max(prefix_support) AS prefix_support"),
                expr(
                    f"sort_array(collect_list(struct({member_fields})) FILTER (WHERE item IS NOT NULL))"
                    " AS members"
                ),
            )
            .where("size(members) > 0")
            .withColumn("stem", expr(f"concat(prefix, {self._implied_items()})"))
            .withColumn("open", expr("array_except(members.item, stem)"))
        )

    def _project(
        self, baskets: Baskets, items: StagedTable, active_branches: StagedTable
    ) -> DataFrame:
        """Project baskets to one row per item, with the tail limited to that item's partners."""
        base_cols = [*self.by, *self.tally.per_basket]
        if active_branches.small:
            cells = baskets.narrow.withColumn("item", explode("items"))
            tails = cells.select(
                *base_cols, expr("items AS tail"), expr("array(item) AS prefix")
            )
            narrow_tails = self._trim(tails, active_branches)
        else:
            narrow_tails = self._trim_by_id(
                self._id_tails(baskets, items), items, active_branches
            )
        if baskets.wide is None:
            return narrow_tails

        pairs = active_branches.df.select(
            *self.by, expr("prefix[0] AS item"), expr("explode(open) AS partner")
        )
        wide_tails = (
            match_wide_baskets(pairs, baskets, self.by)
            .groupBy(*baskets.key, "item")
            .agg(expr("collect_list(partner) AS tail"))
            .select(*base_cols, "tail", expr("array(item) AS prefix"))
        )
        return narrow_tails.union(self._trim(wide_tails, active_branches))

    def _id_tails(self, baskets: Baskets, items: StagedTable) -> DataFrame:
        """Encode narrow baskets as item IDs to reduce shuffle size.

        Each row has a frequent item's ID and a tail with the IDs of the basket's more common items.
        """
        cells = baskets.narrow.where("size(items) >= 3")
        cells = cells.select(*baskets.key, expr("explode(items) AS item"))
        item_lookup = items.select(*self.by, "item", "item_id", "support")
        return (
            join_staged_table(cells, item_lookup, [*self.by, "item"])
            .groupBy(*baskets.key)
            .agg(
                expr(
                    "sort_array(collect_list(struct(support, item, item_id))).item_id AS tail"
                )
            )
            .select("*", expr("posexplode(tail) AS (position, item_id)"))
            .withColumn("tail", expr("slice(tail, position + 2, size(tail))"))
            .where("size(tail) >= 2")
            .select(*self.tally.per_basket, "item_id", "tail")
        )

    def _trim_by_id(
        self, tails: DataFrame, items: StagedTable, active_branches: StagedTable
    ) -> DataFrame:
        """Prune :meth:`_id_tails` output as :meth:`_trim` does, decoding only the remaining IDs."""
        join_keys = [*self.by, "item"]
        item_ids = items.select(*join_keys, "item_id")
        branch_cols = [*self.by, "prefix", "stem", "min_support"]
        members = active_branches.df.select(
            *branch_cols, expr("posexplode(open) AS (position, item)")
        )
        sorted_members_sql = "sort_array(collect_list(struct(position, item, item_id)))"
        encoded_branches = (
            join_staged_table(members, item_ids, join_keys)
            .groupBy(*branch_cols)
            .agg(
                expr(f"{sorted_members_sql}.item AS open"),
                expr(f"{sorted_members_sql}.item_id AS _open_ids"),
            )
            .withColumn("item", expr("prefix[0]"))
        )
        joined = shuffle_join(
            tails, join_staged_table(encoded_branches, item_ids, join_keys), ["item_id"]
        )
        decode_sql = "element_at(open, int(array_position(_open_ids, _id)))"
        return self._cut(
            joined, f"transform(array_intersect(_open_ids, tail), _id -> {decode_sql})"
        )

    def _trim(self, tails: DataFrame, active_branches: StagedTable) -> DataFrame:
        """Prune each ``tail`` to the items that extend its ``prefix``, in branch order."""
        joined = join_staged_table(
            tails.where("size(tail) >= 2"), active_branches, [*self.by, "prefix"]
        )
        return self._cut(joined, "array_intersect(open, tail)")

    def _cut(self, joined: DataFrame, tail_sql: str) -> DataFrame:
        return joined.select(
            *self.by,
            *self.tally.names,
            "min_support",
            expr("stem AS prefix"),
            expr("size(open) AS choices"),
            expr(f"{tail_sql} AS tail"),
        )

    def _descend(
        self,
        prune_tails: Callable[[StagedTable], DataFrame],
        branches: StagedTable,
        level: int,
    ) -> MiningStep:
        """Emit the itemsets in ``branches`` and build the next frontier from extendable branches."""
        members = branches.df.select(*self.by, "stem", inline("members"))
        itemsets = self._itemsets(members, "array_union(stem, array(item))")
        if level == self.max_size or (branches.metrics["longest"] or 0) < 2:
            return MiningStep(itemsets, None, level)

        active_branches = branches.where("size(open) >= 2").select(
            *self.by, "prefix", "stem", "open", "min_support"
        )
        pruned_tails = prune_tails(active_branches).where("size(tail) >= 2")
        merged_tails = self.tally.total(
            pruned_tails, "min_support", "prefix", "choices", "tail"
        )
        return MiningStep(itemsets, stage_frontier(merged_tails), level)

    def _split(self, frontier: DataFrame, level: int) -> MiningStep:
        """Append each tail item to the prefix in turn, and count the new prefixes' extensions."""
        children = frontier.select(
            "*", expr("posexplode(tail) AS (position, item)")
        ).select(
            *self.by,
            *self.tally.names,
            "min_support",
            expr("array_append(prefix, item) AS prefix"),
            expr("slice(tail, position + 2, size(tail)) AS tail"),
        )
        # The null sentinel item counts the support of the prefix itself.
        candidates = children.withColumn(
            "item", expr("explode(array_append(tail, NULL))")
        )
        extensions = (
            self.tally.total(candidates, "min_support", "prefix", "item")
            .where("support >= min_support")
            .withColumn("prefix_support", expr("if(item IS NULL, support, NULL)"))
        )
        branches = stage(written(self._branches(extensions)), longest="max(size(open))")
        return self._descend(
            partial(self._trim, children.drop("min_support")), branches, level
        )

    def _finish(self, frontier: DataFrame) -> DataFrame:
        """Count every subset of two or more tail items, enumerated by bitmask."""
        masks = frontier.withColumn(
            "mask", expr("explode(sequence(3, shiftleft(1, size(tail)) - 1))")
        ).where("bit_count(mask) >= 2")
        if self.max_size is not None:
            masks = masks.where(f"size(prefix) + bit_count(mask) <= {self.max_size}")
        subsets = masks.withColumn(
            "tail", expr("filter(tail, (item, position) -> getbit(mask, position) = 1)")
        )
        supports = self.tally.total(subsets, "min_support", "prefix", "tail")
        frequent = self._kept(
            supports.where("support >= min_support"), "concat(prefix, tail)"
        )
        return self._itemsets(frequent, "concat(prefix, tail)")

    def _kept(self, supports: DataFrame, items_sql: str) -> DataFrame:
        if self.keep is None:
            return supports
        full_itemset = concat(array(*self.heads), expr(items_sql))
        candidates = supports.withColumn("items", array_compact(full_itemset))
        return candidates.where(self.keep).drop("items")

    def _itemsets(self, supports: DataFrame, items_sql: str) -> DataFrame:
        return supports.select(
            *self.by, expr(f"sort_array({items_sql}) AS items"), *self.tally.names
        )
