"""Approximate supports and distinct counts using sampling and mergeable sketches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    pmod,
    theta_sketch_agg,
    xxhash64,
)

from basketweave.operators.baskets import Baskets
from basketweave.operators.mining import mine
from basketweave.operators.supports import Share
from basketweave.staging import shuffle_join

# Base-2 logarithms of the sketch sizes. Both give a standard error of about 1%.
_THETA_BITS = 13
_HLL_BITS = 13


def mine_sample(
    df: DataFrame,
    key: Sequence[str],
    item_col: str,
    min_support: Share,
    sample_support: int = 800,
) -> DataFrame:
    """Mine frequent ``items`` with ``estimated_support`` from a deterministic sample of baskets.

    Whole baskets are sampled at a rate that gives an itemset at the threshold an expected support
    of ``sample_support``, regardless of table size. The relative standard error of an estimate is
    then at most ``1 / sqrt(sample_support)``. Tables too small to sample are mined in full.
    """
    item_rows = df.select(*key, item_col).dropna()
    basket_count = item_rows.select(*key).distinct().count()
    threshold = min_support.of(basket_count)
    if threshold > sample_support:
        hash_bucket = pmod(xxhash64(*key), lit(threshold))
        item_rows = item_rows.where(hash_bucket < sample_support)
    sample = Baskets.from_rows(item_rows, key, item_col)
    scale_factor = basket_count / max(sample.count, 1)
    frequent_itemsets = mine(
        sample, -(-threshold * sample.count // max(basket_count, 1))
    )
    return frequent_itemsets.select(
        "items", (col("support") * scale_factor).alias("estimated_support")
    )


def build_basket_sketches(
    df: DataFrame, key: Sequence[str], item_col: str
) -> DataFrame:
    """Build a bounded-size theta ``sketch`` of the basket keys for each ``item``."""
    item_rows = df.dropna(subset=[*key, item_col])
    return item_rows.groupBy(col(item_col).alias("item")).agg(
        theta_sketch_agg(xxhash64(*key), _THETA_BITS).alias("sketch")
    )


def estimate_supports(sketches: DataFrame, itemsets: DataFrame) -> DataFrame:
    """Return the distinct ``items`` with their ``estimated_support``.

    Uses only the sketches from :func:`build_basket_sketches`, without reading the baskets.
    """
    itemset_items = (
        itemsets.select("items").distinct().withColumn("item", explode("items"))
    )
    item_sketches = shuffle_join(itemset_items, sketches, ["item"])
    estimates = (
        item_sketches.groupBy("items")
        .agg(
            expr("theta_intersection_agg(sketch) AS shared"), expr("count(*) AS known")
        )
        .where("known = size(items)")
        .selectExpr("items", "double(theta_sketch_estimate(shared)) AS estimate")
    )
    return (
        estimates.union(itemsets.selectExpr("items", "0D"))
        .groupBy("items")
        .agg(expr("max(estimate) AS estimated_support"))
    )


def distinct_sketch(*columns: str) -> Column:
    """Aggregate the distinct combinations of ``columns`` into a HyperLogLog sketch."""
    return hll_sketch_agg(xxhash64(*columns), _HLL_BITS)


def estimate_union_cardinality(sketch_col: str) -> Column:
    """Return an aggregate that merges HyperLogLog sketches and estimates the distinct count."""
    return hll_sketch_estimate(hll_union_agg(sketch_col))
