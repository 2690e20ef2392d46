"""Sample-based previews, estimates and statistical tests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, date_format, explode, lit, trunc

from basketweave.functions.itemsets import itemset_columns, itemset_size
from basketweave.operators import approximate
from basketweave.operators.mining import mine
from basketweave.operators.profiles import support_quantiles
from basketweave.operators.significance import find_significant_sets
from basketweave.operators.supports import Share
from basketweave.plans import sql
from basketweave.plans.inputs import (
    CUSTOMER_DAY_KEY,
    DEFAULT_MIN_SUPPORT,
    load_customer_day_baskets,
    resolve_output_folder,
)
from basketweave.plans.lists import load_watchlist_itemsets
from basketweave.sources.tables import read_table, overwrite_table
from basketweave.staging import join_staged_table, stage


def sampled_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate product itemsets with at least 0.5% support from about 160,000 sampled baskets."""
    purchases = read_table(spark, data_dir, "purchases")
    min_support = Share(one_in=200, at_least=5)
    itemsets = approximate.mine_sample(
        purchases, CUSTOMER_DAY_KEY, "product_id", min_support
    )
    return itemsets.select(*itemset_columns(), "estimated_support")


def watchlist_support_estimates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one sketch per product to ``sketches``, and use them to estimate watchlist supports."""
    purchases = read_table(spark, data_dir, "purchases")
    sketches = overwrite_table(
        approximate.build_basket_sketches(purchases, CUSTOMER_DAY_KEY, "product_id"),
        f"{resolve_output_folder(spark, output)}/sketches",
    )
    watchlist = stage(load_watchlist_itemsets(spark, data_dir))
    estimates = join_staged_table(
        approximate.estimate_supports(sketches, watchlist.df), watchlist, ["items"]
    )
    return estimates.select(
        "set_id", itemset_size("items").alias("set_size"), "estimated_support"
    )


def approx_item_reach(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate each product's distinct basket and customer counts, per month and overall.

    The monthly sketches are written to ``monthly_reach`` and merged to produce the 'all' rows.
    """
    purchases = read_table(spark, data_dir, "purchases")
    purchases = purchases.dropna(subset=[*CUSTOMER_DAY_KEY, "product_id"])
    monthly_sketches = purchases.groupBy(
        "product_id", trunc("sold_on", "month").alias("month")
    ).agg(
        approximate.distinct_sketch(*CUSTOMER_DAY_KEY).alias("baskets"),
        approximate.distinct_sketch("customer_id").alias("customers"),
    )
    stored_sketches = overwrite_table(
        monthly_sketches, f"{resolve_output_folder(spark, output)}/monthly_reach"
    )
    month_labels = explode(array(date_format("month", "yyyy-MM"), lit("all")))
    return (
        stored_sketches.withColumn("month_label", month_labels)
        .groupBy("product_id", "month_label")
        .agg(
            approximate.estimate_union_cardinality("baskets").alias(
                "estimated_baskets"
            ),
            approximate.estimate_union_cardinality("customers").alias(
                "estimated_customers"
            ),
        )
    )


def approx_support_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median and upper quantiles of product and pair supports from a histogram."""
    return support_quantiles(
        load_customer_day_baskets(spark, data_dir), [500, 900, 990, 999]
    )


APPROX_SUPPORT_QUANTILES_SQL = f"""
WITH {sql.PURCHASE_BASKET_ITEMS_CTE}, {sql.ITEM_COUNTS_CTE}, {sql.ORDERED_PAIRS_CTE},
ordered AS (
    SELECT set_size, list(support ORDER BY support) AS supports
    FROM (
        SELECT 1::BIGINT AS set_size, support FROM singles
        UNION ALL SELECT 2, support FROM pairs WHERE a < b
    )
    GROUP BY set_size
)
SELECT set_size, per_mille, len(supports) AS set_count,
       supports[(per_mille * set_count + 999) // 1000] AS support_at
FROM ordered, (SELECT unnest([500, 900, 990, 999])::BIGINT AS per_mille)
"""


def significant_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent itemsets that are significant given basket sizes and product frequencies."""
    baskets = load_customer_day_baskets(spark, data_dir)
    significant = find_significant_sets(baskets, mine(baskets, DEFAULT_MIN_SUPPORT))
    return significant.select(
        *itemset_columns(), "support", "expected_support", "p_value"
    )
