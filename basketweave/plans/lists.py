"""Queries over user-supplied itemsets: saved business lists and the analysts' watchlist."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from basketweave.functions.itemsets import (
    itemset_columns,
    itemset_sort_keys,
    itemset_size,
)
from basketweave.operators.containment import as_itemsets, containing, count_supports
from basketweave.operators.ordering import with_row_number
from basketweave.operators.tiling import skew_join
from basketweave.plans import sql
from basketweave.plans.inputs import (
    DEFAULT_MIN_SUPPORT,
    load_user_baskets,
    load_customer_day_baskets,
)
from basketweave.sources.tables import read_table
from basketweave.staging import join_staged_table, stage


def load_watchlist_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``set_id`` and canonical ``items`` for each non-empty watchlist itemset."""
    watchlist = read_table(spark, data_dir, "watchlist").select("set_id", "product_ids")
    return as_itemsets(watchlist, "product_ids")


def saved_lists_canonical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate saved lists, adding a count (``copies``) and report-order rank (``place``)."""
    saved_lists = as_itemsets(
        read_table(spark, data_dir, "saved_lists"), "business_ids"
    )
    itemset_counts = saved_lists.groupBy("items").agg(expr("count(*) AS copies"))
    return with_row_number(itemset_counts, itemset_sort_keys()).select(
        *itemset_columns(), "copies", "place"
    )


SAVED_LISTS_CANONICAL_SQL = f"""
WITH {sql.build_item_lists_cte("saved_lists", "business_ids")}
SELECT {sql.ITEMSET_COLUMNS}, count(*) AS copies, row_number() OVER (ORDER BY len(items), items) AS place
FROM lists GROUP BY items
"""


def saved_list_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each saved list to the users who visited every business on it.

    Lists are deduplicated for the containment join, so each distinct itemset is matched only once.
    """
    saved_lists = stage(
        as_itemsets(read_table(spark, data_dir, "saved_lists"), "business_ids")
    )
    matches = containing(
        load_user_baskets(spark, data_dir), saved_lists.df.select("items").distinct()
    )
    return skew_join(matches, saved_lists, ["items"]).select(
        "list_id",
        "user_id",
        itemset_size("items").alias("set_size"),
        expr("user_id <=> owner_id AS is_owner"),
    )


SAVED_LIST_MATCHES_SQL = f"""
WITH {sql.USER_BASKET_ITEMS_CTE}, {sql.build_item_lists_cte("saved_lists", "business_ids")}, {sql.held("lists")}
SELECT list_id, basket AS user_id, len(items) AS set_size,
       basket IS NOT DISTINCT FROM owner_id AS is_owner
FROM lists JOIN held USING (items)
"""


def watchlist_supports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the support and a ``frequent`` flag for watchlist itemsets with non-zero support."""
    baskets = load_customer_day_baskets(spark, data_dir)
    watchlist = stage(load_watchlist_itemsets(spark, data_dir))
    supports = join_staged_table(
        count_supports(baskets, watchlist.df.select("items")), watchlist, ["items"]
    )
    is_frequent = col("support") >= DEFAULT_MIN_SUPPORT.of(baskets.count)
    return supports.select(
        "set_id", *itemset_columns(), "support", is_frequent.alias("frequent")
    )


WATCHLIST_SUPPORTS_SQL = f"""
WITH {sql.PURCHASE_BASKET_ITEMS_CTE}, {sql.build_item_lists_cte("watchlist", "product_ids")}, {sql.held("lists")}
SELECT set_id, {sql.ITEMSET_COLUMNS}, count(*) AS support, count(*) >= {sql.USUAL_THRESHOLD} AS frequent
FROM lists JOIN held USING (items), total
GROUP BY set_id, items, n
"""
