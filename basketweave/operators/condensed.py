"""Mine closed and maximal itemsets without enumerating all frequent itemsets.

Forty items that always occur together have 2**40 frequent subsets but one closed itemset. These
miners prune such subsets and return a manageable superset of the result, which is then filtered.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_xor,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    xxhash64,
)

from basketweave.functions.itemsets import drop_one_subsets
from basketweave.operators.baskets import Baskets
from basketweave.operators.containment import count_supports
from basketweave.operators.mining import Miner, MiningStep
from basketweave.operators.supports import Measure, Share, AggregationSpec
from basketweave.staging import (
    checkpoint_reliably,
    join_staged_table,
    shuffle_join,
    stage,
)


def mine_closed(baskets: Baskets, min_support: int | Share) -> DataFrame:
    """Return the frequent ``items`` that have no proper superset with equal ``support``.

    Itemsets that occur in the same baskets share a closure, which is the largest of them. Their
    sets of baskets are compared by a 128-bit fingerprint that is aggregated alongside the support.
    """
    fingerprint_measures = [
        Measure(f"fingerprint_{half}", xxhash64(lit(half), *baskets.key), bit_xor)
        for half in ("low", "high")
    ]
    agg_spec = AggregationSpec(measures=fingerprint_measures)
    candidates = _ClosureMiner(agg_spec).run(baskets, min_support)
    closures = candidates.groupBy(*agg_spec.names).agg(
        expr("max_by(items, size(items)) AS items")
    )
    return closures.select("items", "support")


def mine_maximal(
    baskets: Baskets, min_support: int | Share, measures: Sequence[Measure] = ()
) -> DataFrame:
    """Return frequent ``items`` that have no frequent superset, with ``support`` and measures."""
    candidates = _LookaheadMiner(AggregationSpec(measures=measures)).run(
        baskets, min_support
    )
    return filter_maximal_itemsets(candidates.distinct())


def filter_maximal_itemsets(itemsets: DataFrame) -> DataFrame:
    """Keep rows whose ``items`` are not a subset of another row's. Itemsets must be distinct."""
    itemsets = checkpoint_reliably(itemsets)
    # Most itemsets are another itemset minus one item, so a cheap equi-join prunes them first.
    subsets = itemsets.select(
        explode(drop_one_subsets("items")).alias("items")
    ).distinct()
    candidates = stage(shuffle_join(itemsets, subsets, ["items"], "left_anti"))

    candidates_with_id = candidates.df.withColumn(
        "holder", monotonically_increasing_id()
    )
    candidate_baskets = Baskets.from_arrays(candidates_with_id, ["holder"], "items")
    maximal_itemsets = count_supports(
        candidate_baskets, candidates.df.select("items")
    ).where("support = 1")
    return join_staged_table(maximal_itemsets.select("items"), candidates, ["items"])


class _ClosureMiner(Miner):
    """Extends a prefix with items common to all its baskets, as every closed superset has them."""

    def _implied_items(self) -> str:
        return "filter(members, member -> member.support = prefix_support).item"

    def _counts_as_partner(self) -> str:
        return "support < item_support"


class _LookaheadMiner(_ClosureMiner):
    """Also prunes a branch whose full itemset is frequent, as no proper subset can be maximal."""

    def _counts_as_partner(self) -> str:
        # Lookahead pruning needs the branch to stay intact, regardless of its length.
        return "false"

    def _split(self, frontier: DataFrame, level: int) -> MiningStep:
        frequent_branches = stage(
            frontier.where("size(tail) = choices AND support >= min_support")
        )
        join_keys = [*self.by, "prefix"]
        step = super()._split(
            join_staged_table(
                frontier, frequent_branches.select(*join_keys), join_keys, "left_anti"
            ),
            level,
        )
        itemsets = step.found.union(
            self._itemsets(frequent_branches.df, "concat(prefix, tail)")
        )
        return MiningStep(itemsets, step.frontier, level)
