"""Exact support counts for item pairs, robust to very wide baskets.

Pairs are enumerated only within narrow baskets, whose size is bounded, and only between frequent
items. Wide baskets are not expanded into all their pairs. They are matched against the candidate
pairs that could still reach their threshold:

* Pairs seen in narrow baskets, if the wide baskets of their items could supply the missing support.
* Pairs that need ``s`` wide baskets and have no other support. Such a pair must occur in a basket
  that is not among the ``s - 1`` widest of either item, so those expensive baskets are skipped
  (prefix filtering). If one fewer is skipped, the pair must occur in two of the remaining baskets.
  Far fewer items share two given baskets than one, so items are joined on these two-basket
  *signatures* whenever generating them is cheaper.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr, lit, struct, xxhash64

from basketweave.operators.baskets import Baskets
from basketweave.operators.ordering import with_row_number
from basketweave.operators.supports import (
    ItemThreshold,
    AggregationSpec,
    frequent_items,
)
from basketweave.operators.tiling import skew_join, generate_member_pairs
from basketweave.staging import (
    StagedTable,
    checkpoint_reliably,
    join_staged_table,
    estimate_task_count,
)

_PAIR_COLUMNS = ("item", "partner", "item_support", "partner_support", "min_support")


def frequent_pairs(
    baskets: Baskets, min_support: ItemThreshold, by: Sequence[str] = ()
) -> DataFrame:
    """Find the item pairs that meet ``min_support`` within each ``by`` group.

    Returns ``item_a < item_b``, the pair's ``support``, and the items' ``support_a`` and
    ``support_b``.
    """
    tally = AggregationSpec(by)
    items = frequent_items(baskets, min_support, tally)
    return canonicalize_pairs(count_pairs(baskets, items, tally), by)


def count_pairs(
    baskets: Baskets, items: StagedTable, tally: AggregationSpec
) -> DataFrame:
    """Find the frequent pairs among ``frequent_items`` rows; see :func:`finalize_pair_supports`."""
    partial_supports = count_pair_supports(
        encode_baskets(baskets, items, tally.by), tally
    )
    return finalize_pair_supports(partial_supports, baskets, items, tally)


def encode_baskets(
    baskets: Baskets, items: StagedTable, by: Sequence[str]
) -> DataFrame:
    """Restrict narrow baskets to the given items and encode each item as its ``item_id``.

    The partition count is based on the expected number of pairs rather than the small input size.
    """
    item_rows = baskets.narrow.where("size(items) >= 2")
    item_rows = item_rows.select(*baskets.key, expr("explode(items) AS item"))
    item_rows = join_staged_table(
        item_rows, items.select(*by, "item", "item_id"), [*by, "item"]
    )
    if baskets.pair_rows:
        num_partitions = estimate_task_count(item_rows.sparkSession, baskets.pair_rows)
        item_rows = item_rows.repartition(num_partitions, *baskets.key)
    return item_rows.groupBy(*baskets.key).agg(
        expr("sort_array(collect_list(item_id)) AS items")
    )


def count_pair_supports(narrow_df: DataFrame, tally: AggregationSpec) -> DataFrame:
    """Aggregate each pair ``first < second`` from sorted ``items`` arrays of bounded length."""
    first_items = narrow_df.select(
        *tally.by,
        *tally.per_basket,
        "items",
        expr("posexplode(items) AS (position, first)"),
    )
    second_item = expr("explode(slice(items, position + 2, size(items)))")
    return tally.total(first_items.withColumn("second", second_item), "first", "second")


def finalize_pair_supports(
    partial_supports: DataFrame,
    baskets: Baskets,
    items: StagedTable,
    tally: AggregationSpec,
) -> DataFrame:
    """Add wide baskets to the narrow-basket aggregates of ID pairs and keep the frequent pairs.

    Returns each pair's aggregates with its less frequent ``item``, the ``partner``, their
    ``item_support`` and ``partner_support``, and the pair's ``min_support``.
    """
    min_narrow_support = items.metrics["least_narrow_support"]
    partial_supports = partial_supports.where(f"support >= {min_narrow_support}")
    if min_narrow_support <= 0:
        wide_only_pairs = _wide_only_candidates(baskets, items, tally.by).withColumn(
            "support", lit(0)
        )
        partial_supports = partial_supports.unionByName(
            wide_only_pairs, allowMissingColumns=True
        )

    candidates = _prune_by_support_bound(partial_supports, items, tally)
    if baskets.wide is None:
        return candidates
    if min_narrow_support <= 0:
        candidates = tally.total(candidates, *_PAIR_COLUMNS)
    candidates = checkpoint_reliably(candidates)
    wide_matches = match_wide_baskets(candidates.drop(*tally.names), baskets, tally.by)
    wide_matches = wide_matches.select(*tally.by, *_PAIR_COLUMNS, *tally.per_basket)
    return tally.total(candidates.unionByName(wide_matches), *_PAIR_COLUMNS).where(
        "support >= min_support"
    )


def canonicalize_pairs(pairs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Convert :func:`finalize_pair_supports` output to the :func:`frequent_pairs` schema."""
    return pairs.select(
        *by,
        expr("least(item, partner) AS item_a"),
        expr("greatest(item, partner) AS item_b"),
        "support",
        expr("if(item < partner, item_support, partner_support) AS support_a"),
        expr("if(item < partner, partner_support, item_support) AS support_b"),
    )


def match_wide_baskets(
    pairs: DataFrame, baskets: Baskets, by: Sequence[str] = ()
) -> DataFrame:
    """Join each pair to the key of every wide basket containing both ``item`` and ``partner``."""
    item_rows = baskets.wide_table
    item_matches = skew_join(
        pairs, item_rows.select(*baskets.key, "item"), [*by, "item"]
    )
    partners = item_rows.select(*baskets.key, expr("item AS partner"))
    return join_staged_table(
        item_matches, partners, [*baskets.key, "partner"], "left_semi"
    )


def _prune_by_support_bound(
    partial_supports: DataFrame, items: StagedTable, tally: AggregationSpec
) -> DataFrame:
    """Drop pairs that cannot reach their threshold even after adding wide baskets.

    Item IDs are decoded, with the less frequent item first.
    """
    item_stats_sql = "struct(support, item, wide_support, min_support)"
    for side in ("first", "second"):
        item_stats = items.select(
            *tally.by, expr(f"item_id AS {side}"), expr(f"{item_stats_sql} AS _{side}")
        )
        partial_supports = join_staged_table(
            partial_supports, item_stats, [*tally.by, side]
        )
    threshold = "greatest(_first.min_support, _second.min_support)"
    can_reach_threshold = (
        f"support + least(_first.wide_support, _second.wide_support) >= {threshold}"
    )
    return partial_supports.where(can_reach_threshold).select(
        *tally.by,
        expr("least(_first, _second).item AS item"),
        expr("greatest(_first, _second).item AS partner"),
        expr("least(_first.support, _second.support) AS item_support"),
        expr("greatest(_first.support, _second.support) AS partner_support"),
        expr(f"{threshold} AS min_support"),
        *tally.names,
    )


def _wide_only_candidates(
    baskets: Baskets, items: StagedTable, by: Sequence[str]
) -> DataFrame:
    """Return a superset, with duplicates, of the ID pairs frequent in wide baskets alone."""
    eligible_items = items.where("wide_support >= min_support").select(
        *by, "item", "item_id", "min_support"
    )
    item_rows = join_staged_table(
        baskets.sized_wide_cells(), eligible_items, [*by, "item"]
    )
    ranked_by_size = with_row_number(
        item_rows, [desc("basket_size"), *baskets.key], within=[*by, "item_id"]
    )
    prefixes = ranked_by_size.where("place >= min_support")

    prefix_stats = prefixes.groupBy(*baskets.key).agg(
        expr("count(*) AS n"),
        expr("sum(place - min_support + 1) AS signatures"),
        expr("min(min_support) AS least"),
    )
    use_signatures_sql = "sum(n / 2 * (n - 1)) > sum(signatures) AND min(least) >= 2"
    if not prefix_stats.selectExpr(use_signatures_sql).first()[0]:
        return generate_member_pairs(prefixes, baskets.key, "item_id").select(
            *by, "first", "second"
        )

    # Basket hashes can collide. The rank keeps baskets distinct, so collisions only add candidates.
    basket = struct(xxhash64(*baskets.key).alias("code"), "place").alias("basket")
    extended_prefixes = ranked_by_size.where("place >= min_support - 1").select(
        *by, "item_id", basket
    )
    signatures = generate_member_pairs(
        extended_prefixes, [*by, "item_id"], "basket"
    ).select(*by, "item_id", expr("xxhash64(first.code, second.code) AS signature"))
    return generate_member_pairs(signatures, [*by, "signature"], "item_id").select(
        *by, "first", "second"
    )
