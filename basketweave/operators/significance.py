"""Find itemsets that are more frequent than expected from basket sizes and item counts alone.

Baskets are randomised with Curveball trades (Strona et al., 2014): two baskets keep their shared
items and randomly redistribute the rest. This preserves every basket's size and every item's count
exactly.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_except,
    col,
    concat,
    desc,
    expr,
    get,
    lead,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from basketweave.operators.baskets import Baskets
from basketweave.operators.containment import ItemsetIndex
from basketweave.operators.ordering import with_row_number
from basketweave.operators.supports import item_supports
from basketweave.sources.tables import create_literal_df
from basketweave.staging import checkpoint_reliably, join_staged_table, stage, written

# Mean number of baskets per random pool. Baskets are paired for trading within a pool.
_POOL_SIZE = 64

# Maximum number and byte length of items given a two-byte code. Neither limit affects results.
_CODED_ITEMS = 2**14
_CODED_ITEM_BYTES = 64


class _Codebook:
    """Dictionary encoding for the most frequent items, since every trade shuffles every basket.

    A packed basket stores those items in ``_codes`` and the rest, unencoded, in ``items``.
    """

    def __init__(self, baskets: Baskets):
        is_encodable = (
            f"octet_length(item) <= {_CODED_ITEM_BYTES} AND is_valid_utf8(item)"
        )
        items = (
            item_supports(baskets).where(is_encodable).where(~col("item").contains(","))
        )
        top_items = items.orderBy(desc("support"), "item").limit(_CODED_ITEMS)
        names = [row.item for row in top_items.select("item").collect()]
        entries = list(enumerate(names))
        self._table = stage(
            create_literal_df(items.sparkSession, entries, "code SHORT, item STRING")
        )
        self._names = split(lit(",".join(names)), ",")

    def name(self, code: Column) -> Column:
        return get(self._names, code)

    def packed(self, cells: DataFrame, key: Sequence[str]) -> DataFrame:
        encoded_rows = join_staged_table(
            cells, self._table.select("item", expr("code AS _code")), ["item"], "left"
        )
        return encoded_rows.groupBy(*key).agg(
            expr("collect_list(_code) AS _codes"),
            expr("collect_list(if(_code IS NULL, item, NULL)) AS items"),
        )

    def unpacked(self, baskets: DataFrame) -> DataFrame:
        items = concat(transform("_codes", lambda code: self.name(code)), "items")
        return baskets.withColumn("items", sort_array(items)).drop("_codes")


def randomise_baskets(
    baskets: Baskets, copies: int, trades: int, seed: int = 0
) -> Baskets:
    """Create independent randomised copies of the baskets, identified by a new ``copy`` key column.

    Every basket takes part in about ``trades`` trades, each of which separates about half of the
    items that are still together. Randomness is hash-based, so task retries are deterministic.
    Alternate rounds pair baskets of similar size, since a small basket can change little in a large
    one. Wide baskets use the same algorithm row by row, so the representation does not affect the
    result.
    """
    copy_id = expr(f"explode(sequence(1, {copies}))")
    replicated = baskets.labelled("copy", copy_id)
    key, wide = replicated.key, replicated.wide
    size_class = expr("length(bin(basket_size)) div 2")
    baskets_per_class = dict(baskets.sizes().groupBy(size_class).count().collect())
    pools_per_class = [
        max(1, baskets_per_class.get(class_id, 0) // _POOL_SIZE)
        for class_id in range(33)
    ]

    codebook = _Codebook(baskets)
    narrow = codebook.packed(Baskets(baskets.key, baskets.narrow).cells(), baskets.key)
    narrow = narrow.withColumn("copy", copy_id).select(*key, "_codes", "items")
    for trade_round in range(trades):
        basket_hash = xxhash64(lit(seed), lit(trade_round), *key)
        stratified_pool = (
            pmod(basket_hash, lit(pools_per_class)[size_class]) * len(pools_per_class)
            + size_class
        )
        random_pool = pmod(basket_hash, max(1, baskets.count // _POOL_SIZE))
        sized_baskets = narrow.withColumn("basket_size", size("_codes") + size("items"))
        if wide is not None:
            sized_baskets = sized_baskets.unionByName(
                replicated.wide_sizes.df, allowMissingColumns=True
            )
        basket_pairs = _couples(
            sized_baskets,
            key,
            basket_hash,
            stratified_pool if trade_round % 2 else random_pool,
        )
        if wide is None:
            narrow = _trade_items(basket_pairs, key, codebook)
        else:
            basket_pairs = checkpoint_reliably(basket_pairs)
            has_wide_basket = expr(
                "one.items IS NULL OR (two IS NOT NULL AND two.items IS NULL)"
            )
            narrow_partners, wide = _trade_items_wide(
                basket_pairs.where(has_wide_basket), wide, key, codebook
            )
            narrow = _trade_items(
                basket_pairs.where(~has_wide_basket), key, codebook
            ).union(narrow_partners)
    return Baskets(key, written(codebook.unpacked(narrow)), wide)


def _couples(
    seats: DataFrame, key: Sequence[str], lot: Column, pool: Column
) -> DataFrame:
    """Pair adjacent baskets in each pool as ``one`` and ``two``, ordered by the ``lot`` hash.

    If a pool has an odd number of baskets, ``two`` is null for the last one.
    """
    pool_window = Window.partitionBy("copy", "pool").orderBy("lot")
    basket_cols = [*key, "_codes", "items"]
    # Hashes do not compress, so recompute them after the shuffle.
    return (
        seats.select(*basket_cols, pool.alias("pool"))
        .repartition("copy", "pool")
        .select("copy", lot.alias("lot"), "pool", struct(*basket_cols).alias("one"))
        .withColumns(
            {
                "two": lead("one").over(pool_window),
                "seat": row_number().over(pool_window),
            }
        )
        .where("seat % 2 = 1")
    )


def _trade_items_wide(
    basket_pairs: DataFrame, wide: DataFrame, key: Sequence[str], codebook: _Codebook
) -> tuple[DataFrame, DataFrame]:
    """Apply the same trade as :func:`_trade_items` to pairs that include a wide basket.

    Returns the resulting narrow baskets and wide baskets.
    """
    sides = basket_pairs.withColumn("couple", monotonically_increasing_id()).selectExpr(
        "couple", "lot", "stack(2, true, one, false, two) AS (is_one, side)"
    )
    sides = sides.where("side IS NOT NULL").select("couple", "lot", "is_one", "side.*")
    sides = stage(codebook.unpacked(sides))
    side_cols = ["couple", "lot", "is_one"]
    item_rows = sides.df.select(*side_cols, expr("explode(items) AS item")).union(
        join_staged_table(wide, sides.select(*key, *side_cols), key).select(
            *side_cols, "item"
        )
    )
    item_membership = checkpoint_reliably(
        item_rows.groupBy("couple", "lot", "item").agg(
            expr("count(*) = 2 AS shared"), expr("some(is_one) AS is_one")
        )
    )
    unshared_items = item_membership.where("NOT shared")
    split_points = stage(
        unshared_items.groupBy("couple").agg(expr("count_if(is_one) AS cut"))
    )
    permuted_items = with_row_number(
        unshared_items, [xxhash64("item", "lot"), "item"], within=["couple"]
    )
    reassigned_items = join_staged_table(
        permuted_items, split_points, ["couple"]
    ).selectExpr("couple", "item", "place <= cut AS is_one")
    shared_items = item_membership.where("shared").selectExpr(
        "couple", "item", "explode(array(true, false))"
    )
    basket_keys = sides.select(
        "couple", "is_one", *key, expr("items IS NULL AS is_wide")
    )
    traded_rows = written(
        join_staged_table(
            reassigned_items.union(shared_items), basket_keys, ["couple", "is_one"]
        )
    )
    narrow_partners = codebook.packed(traded_rows.where("NOT is_wide"), key)
    return narrow_partners, traded_rows.where("is_wide").select(*key, "item")


def _trade_items(
    basket_pairs: DataFrame, key: Sequence[str], codebook: _Codebook
) -> DataFrame:
    """Keep each basket pair's shared items and randomly redistribute the rest between the two."""
    unshared_items = {}
    for array_col in ("_codes", "items"):
        partner_items_sql = f"coalesce(two.{array_col}, array())"
        shared_items = expr(f"array_intersect(one.{array_col}, {partner_items_sql})")
        basket_pairs = basket_pairs.withColumn(
            f"shared_{array_col.strip('_')}", shared_items
        )
        unshared_items[array_col] = array_except(
            expr(f"concat(one.{array_col}, {partner_items_sql})"), shared_items
        )

    def build_sort_entry(name: Column, code: Column, item: Column) -> Column:
        fields = code.cast("short").alias("code"), item.cast("string").alias("item")
        return struct(xxhash64(name, "lot").alias("draw"), *fields)

    sort_entries = concat(
        transform(
            unshared_items["_codes"],
            lambda code: build_sort_entry(codebook.name(code), code, lit(None)),
        ),
        transform(
            unshared_items["items"],
            lambda item: build_sort_entry(item, lit(None), item),
        ),
    )
    split_point_sql = (
        "size(one._codes) + size(one.items) - size(shared_codes) - size(shared_items)"
    )
    permuted_df = basket_pairs.withColumns(
        {"stack": sort_array(sort_entries), "cut": expr(split_point_sql)}
    )
    reassign_sql = """
        stack(2, one, slice(stack, 1, cut),
                 two, slice(stack, cut + 1, size(stack))) AS (basket, hand)
    """
    return (
        permuted_df.selectExpr("shared_codes", "shared_items", reassign_sql)
        .where("basket IS NOT NULL")
        .selectExpr(
            *(f"basket.`{column}`" for column in key),
            "concat(shared_codes, array_compact(hand.code)) AS _codes",
            "concat(shared_items, array_compact(hand.item)) AS items",
        )
    )


def find_significant_sets(
    baskets: Baskets,
    itemsets: DataFrame,
    alpha: float = 0.05,
    copies: int = 2,
    trades: int = 8,
) -> DataFrame:
    """Return the itemsets of two or more ``items`` whose ``support`` is significantly above chance.

    ``expected_support`` is the mean support in the randomised copies. Under the null hypothesis, an
    occurrence is as likely to be in the real baskets as in any one copy. ``p_value`` is a Chernoff
    bound on the probability of at least the observed support, which accounts for the small number
    of copies. An itemset is kept if its ``p_value`` is at most ``alpha`` divided by the number of
    itemsets tested (Bonferroni correction).
    """
    candidates = stage(itemsets.where("size(items) >= 2").select("items", "support"))
    index = ItemsetIndex(candidates.df.select("items"), baskets)
    randomised_supports = index.supports(
        randomise_baskets(baskets, copies, trades)
    ).toDF("items", "by_chance")
    supports = join_staged_table(
        candidates.df, stage(randomised_supports), ["items"], "left"
    ).fillna(0, ["by_chance"])
    pooled_mean_sql = f"((support + by_chance) / {copies + 1})"
    log_likelihood_ratio_sql = f"""
        support * ln(support / {pooled_mean_sql})
        + if(by_chance = 0, 0, by_chance * ln(by_chance / ({copies} * {pooled_mean_sql})))
    """
    return (
        supports.withColumn("expected_support", expr(f"by_chance / {copies}"))
        .withColumn("surprise", expr(log_likelihood_ratio_sql))
        .where("support > expected_support")
        .where(col("surprise") >= math.log(max(candidates.rows, 1) / alpha))
        .selectExpr("items", "support", "expected_support", "exp(-surprise) AS p_value")
    )
