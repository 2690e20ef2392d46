"""Basket tables and their profiles."""

from pyspark.sql import DataFrame, SparkSession

from basketweave.functions.itemsets import basket_columns
from basketweave.functions.retail import customer_day_key
from basketweave.operators import supports
from basketweave.operators.baskets import Baskets
from basketweave.operators.compression import merge_baskets
from basketweave.operators.ordering import with_row_number
from basketweave.operators.profiles import size_profile
from basketweave.plans import sql
from basketweave.plans.inputs import (
    CUSTOMER_DAY_KEY,
    DEFAULT_MIN_SUPPORT,
    load_customer_day_baskets,
    resolve_output_folder,
)
from basketweave.sources.tables import read_table, overwrite_table


def user_baskets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each user's businesses to the ``baskets`` table, and return the baskets as strings."""
    visits = read_table(spark, data_dir, "visits")
    baskets = Baskets.from_rows(visits, ["user_id"], "business_id", materialise=False)
    table = overwrite_table(
        baskets.arrays(), f"{resolve_output_folder(spark, output)}/baskets"
    )
    return table.select("user_id", *basket_columns())


USER_BASKETS_SQL = f"""
WITH {sql.USER_BASKET_ITEMS_CTE}
SELECT c.basket AS user_id, string_agg(item, ',' ORDER BY item) AS basket, count(*) AS basket_size
FROM cells c GROUP BY c.basket
"""


def business_basket_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per business and user, with ``place`` (rank by user id) and ``basket_size``."""
    visits = read_table(spark, data_dir, "visits")
    pairs = visits.select("business_id", "user_id").dropna().distinct()
    members = with_row_number(pairs, ["user_id"], within=["business_id"])
    return members.selectExpr(
        "business_id", "user_id", "place", "group_size AS basket_size"
    )


BUSINESS_BASKET_MEMBERS_SQL = f"""
WITH {sql.BUSINESS_BASKET_ITEMS_CTE}
SELECT basket AS business_id, item AS user_id,
       row_number() OVER (PARTITION BY basket ORDER BY item) AS place,
       count(*) OVER (PARTITION BY basket) AS basket_size
FROM cells
"""


def large_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return baskets with more than 20 products, keyed by ``MM/DD/YY-customer``."""
    purchases = read_table(spark, data_dir, "purchases").dropna(subset=CUSTOMER_DAY_KEY)
    keyed_purchases = purchases.withColumn(
        "basket_id", customer_day_key(*CUSTOMER_DAY_KEY)
    )
    baskets = Baskets.from_rows(
        keyed_purchases, ["basket_id"], "product_id", materialise=False
    )
    return baskets.larger_than(20).arrays().select("basket_id", *basket_columns())


LARGE_BASKETS_SQL = f"""
WITH {sql.PURCHASE_BASKET_ITEMS_CTE}
SELECT basket_id, string_agg(item, ',' ORDER BY item) AS basket, count(*) AS basket_size
FROM (SELECT DISTINCT basket_id, item FROM cells) GROUP BY basket_id HAVING count(*) > 20
"""


def basket_size_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the baskets of each size, the larger baskets, and the distinct products in the latter."""
    profile = size_profile(load_customer_day_baskets(spark, data_dir))
    return profile.withColumnRenamed("items_above", "products_above")


BASKET_SIZE_PROFILE_SQL = f"""
WITH {sql.PURCHASE_BASKET_ITEMS_CTE},
sized AS (SELECT basket, item, count(*) OVER (PARTITION BY basket) AS size FROM cells)
SELECT basket_size, baskets,
       (SELECT count(DISTINCT basket) FROM sized WHERE size > basket_size) AS baskets_above,
       (SELECT count(DISTINCT item) FROM sized WHERE size > basket_size) AS products_above
FROM (SELECT size AS basket_size, count(DISTINCT basket) AS baskets FROM sized GROUP BY size)
"""


def item_supports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's support, its share of baskets, and whether it is frequent."""
    baskets = load_customer_day_baskets(spark, data_dir)
    return supports.item_supports(baskets).selectExpr(
        "item AS product_id",
        "support",
        f"support / {baskets.count} AS basket_share",
        f"support >= {DEFAULT_MIN_SUPPORT.of(baskets.count)} AS frequent",
    )


ITEM_SUPPORTS_SQL = f"""
WITH {sql.PURCHASE_BASKET_ITEMS_CTE}, {sql.ITEM_COUNTS_CTE}
SELECT item AS product_id, support, support / n AS basket_share,
       support >= {sql.USUAL_THRESHOLD} AS frequent
FROM singles, total
"""


def weighted_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop keys and infrequent products, then deduplicate baskets with their count as ``weight``."""
    merged = merge_baskets(
        load_customer_day_baskets(spark, data_dir), DEFAULT_MIN_SUPPORT
    )
    return merged.select(*basket_columns(), "weight")


WEIGHTED_BASKETS_SQL = f"""
WITH {sql.PURCHASE_BASKET_ITEMS_CTE}, {sql.ITEM_COUNTS_CTE}
SELECT content AS basket, basket_size, count(*) AS weight
FROM (
    SELECT string_agg(item, ',' ORDER BY item) AS content, count(*) AS basket_size
    FROM cells JOIN singles USING (item), total
    WHERE support >= {sql.USUAL_THRESHOLD}
    GROUP BY basket
)
GROUP BY ALL
"""
