"""Product itemsets by store, customer, month, subclass, revenue, cohesion and purchase sequence."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from basketweave.functions.itemsets import (
    itemset_to_string,
    itemset_columns,
    itemset_size,
)
from basketweave.operators.baskets import Baskets
from basketweave.operators.constrained import mine_cohesive, mine_with_taxonomy
from basketweave.operators.contrast import mine_against_total, mine_emerging
from basketweave.operators.mining import mine
from basketweave.operators.sequences import mine_frequent_paths
from basketweave.operators.supports import Measure, Share
from basketweave.operators.valuable import mine_high_utility
from basketweave.plans import sql
from basketweave.plans.inputs import (
    CUSTOMER_DAY_KEY,
    DEFAULT_MIN_SUPPORT,
    load_customer_day_baskets,
    flatten_supports,
)
from basketweave.sources.tables import read_table
from basketweave.staging import join_staged_table, stage


def store_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent itemsets per store, with their total support across all stores.

    Minimum support is 0.5% of the store's baskets, and at least 5.
    """
    purchases = read_table(spark, data_dir, "purchases")
    baskets = Baskets.from_rows(
        purchases, ["store_code", *CUSTOMER_DAY_KEY], "product_id"
    )
    return mine_against_total(
        baskets, "store_code", Share(one_in=200, at_least=5)
    ).select(
        "store_code",
        itemset_to_string("items").alias("itemset"),
        "support",
        col("baskets").alias("store_baskets"),
        "total_support",
    )


STORE_ITEMSETS_SQL = f"""
WITH RECURSIVE cells AS (
    SELECT DISTINCT store_code, sold_on || '/' || customer_id || '/' || store_code AS basket,
           product_id AS item
    FROM purchases WHERE basket IS NOT NULL AND item IS NOT NULL
),
{sql.build_frequent_itemsets_ctes("greatest(5, ceil(n / 200))", group="store_code")}, {sql.held("frequent")}
SELECT store_code, array_to_string(items, ',') AS itemset, support, store_baskets, total_support
FROM frequent
JOIN (SELECT store_code, count(DISTINCT basket) AS store_baskets FROM cells GROUP BY ALL)
    ON grp = store_code
JOIN (SELECT items, count(*) AS total_support FROM held GROUP BY ALL) USING (items)
"""


def customer_staples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent itemsets per customer, with their latest purchase date.

    Minimum support is 25% of the customer's baskets, and at least 4.
    """
    staples = mine(
        load_customer_day_baskets(spark, data_dir),
        Share(one_in=4, at_least=4),
        by=["customer_id"],
        measures=[Measure("last_bought", col("sold_on"), F.max)],
    )
    return staples.select("customer_id", *itemset_columns(), "support", "last_bought")


CUSTOMER_STAPLES_SQL = f"""
WITH RECURSIVE {sql.PURCHASE_BASKET_ITEMS_CTE}, {sql.build_frequent_itemsets_ctes("greatest(4, ceil(n / 4))", group="customer_id")}
SELECT grp AS customer_id, {sql.ITEMSET_COLUMNS}, count(*) AS support, max(sold_on) AS last_bought
FROM frequent_hits JOIN (SELECT DISTINCT basket, sold_on FROM cells) USING (basket)
GROUP BY grp, items
"""


def emerging_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine monthly frequent itemsets whose relative support at least doubled month over month."""
    itemsets = mine_emerging(
        load_customer_day_baskets(spark, data_dir),
        "sold_on",
        DEFAULT_MIN_SUPPORT,
        min_growth=2,
    )
    return itemsets.select(
        "month_start",
        itemset_to_string("items").alias("itemset"),
        "support",
        "previous_support",
        "growth",
    )


EMERGING_ITEMSETS_SQL = f"""
WITH RECURSIVE {sql.PURCHASE_BASKET_ITEMS_CTE},
{sql.build_frequent_itemsets_ctes(sql.USUAL_THRESHOLD, group="date_trunc('month', sold_on)::DATE")},
{sql.held("frequent")},
months AS (
    SELECT DISTINCT basket, date_trunc('month', sold_on)::DATE AS own,
           (own + INTERVAL 1 MONTH)::DATE AS following
    FROM cells
)
SELECT grp AS month_start, array_to_string(items, ',') AS itemset, support,
       coalesce(earlier, 0) AS previous_support, (support / n) / (earlier / p) AS growth
FROM frequent
JOIN (SELECT own AS grp, count(*) AS n FROM months GROUP BY ALL) USING (grp)
JOIN (SELECT following AS grp, count(*) AS p FROM months GROUP BY ALL) USING (grp)
LEFT JOIN (
    SELECT following AS grp, items, count(*) AS earlier
    FROM held JOIN months USING (basket) GROUP BY ALL
) USING (grp, items)
WHERE support * p >= 2 * previous_support * n
"""


def taxonomy_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine multi-level itemsets of products ('p:') and subclasses ('s:').

    Minimum support is 0.5% of baskets, and at least 8.
    """
    subclasses = read_table(spark, data_dir, "products").select(
        "product_id", "subclass"
    )
    purchases = read_table(spark, data_dir, "purchases")
    basket_items = join_staged_table(
        purchases, stage(subclasses), ["product_id"], "left"
    ).selectExpr(
        *CUSTOMER_DAY_KEY, "'p:' || product_id AS leaf", "'s:' || subclass AS parent"
    )
    min_support = Share(one_in=200, at_least=8)
    return flatten_supports(
        mine_with_taxonomy(
            basket_items, CUSTOMER_DAY_KEY, "leaf", "parent", min_support
        )
    )


TAXONOMY_ITEMSETS_SQL = f"""
WITH RECURSIVE {sql.PURCHASE_BASKET_ITEMS_CTE},
lineage AS (
    SELECT basket, 'p:' || item AS leaf, 's:' || subclass AS parent
    FROM cells LEFT JOIN products ON product_id = item
),
mixed AS (
    SELECT basket, leaf AS item FROM lineage
    UNION SELECT basket, parent FROM lineage WHERE parent IS NOT NULL
),
{sql.build_frequent_itemsets_ctes("greatest(8, ceil(n / 200))", cells="mixed")},
redundant AS (
    SELECT items FROM (SELECT items, unnest(items) AS leaf FROM frequent)
    JOIN (SELECT DISTINCT leaf, parent FROM lineage) USING (leaf) WHERE list_contains(items, parent)
)
SELECT {sql.ITEMSET_COLUMNS}, support FROM frequent ANTI JOIN redundant USING (items)
"""


def high_revenue_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine high-utility itemsets with support >= 5 and at least 0.2% of total revenue.

    An itemset's revenue counts only the baskets that contain all of its products.
    """
    paid_purchases = read_table(spark, data_dir, "purchases").where("paid_cents > 0")
    basket_item_key = [*CUSTOMER_DAY_KEY, "product_id"]
    basket_items = stage(
        paid_purchases.dropna(subset=basket_item_key)
        .groupBy(*basket_item_key)
        .agg(expr("sum(paid_cents) AS cents")),
        revenue="coalesce(sum(cents), 0)",
    )
    baskets = Baskets.from_rows(
        basket_items.df,
        CUSTOMER_DAY_KEY,
        "product_id",
        value="cents",
        materialise=False,
    )
    itemsets = mine_high_utility(
        baskets, 5, Share(one_in=500).of(basket_items.metrics["revenue"])
    )
    return itemsets.select(
        *itemset_columns(), "support", col("value").alias("revenue_cents")
    )


HIGH_REVENUE_ITEMSETS_SQL = f"""
WITH RECURSIVE cells AS (
    SELECT sold_on || '/' || customer_id AS basket, product_id AS item, sum(paid_cents) AS cents
    FROM purchases WHERE basket IS NOT NULL AND item IS NOT NULL AND paid_cents > 0
    GROUP BY ALL
),
{sql.build_frequent_itemsets_ctes("5")}
SELECT {sql.ITEMSET_COLUMNS}, count(*) // len(items) AS support, sum(cents)::BIGINT AS revenue_cents
FROM (SELECT basket, items, unnest(items) AS item FROM frequent_hits)
JOIN cells USING (basket, item)
GROUP BY items HAVING 500 * sum(cents) >= (SELECT sum(cents) FROM cells)
"""


def cohesive_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine itemsets with support >= 5 and cohesion (all-confidence) >= 0.25.

    Cohesion is the itemset's support divided by the support of its most frequent product.
    """
    itemsets = mine_cohesive(
        load_customer_day_baskets(spark, data_dir), 5, Fraction(1, 4)
    )
    return itemsets.select(*itemset_columns(), "support", "cohesion")


COHESIVE_ITEMSETS_SQL = f"""
WITH RECURSIVE {sql.PURCHASE_BASKET_ITEMS_CTE}, {sql.ITEM_COUNTS_CTE}, {sql.build_frequent_itemsets_ctes("5")}
SELECT {sql.ITEMSET_COLUMNS}, f.support, f.support / max(s.support) AS cohesion
FROM (SELECT items, support, unnest(items) AS item FROM frequent) f JOIN singles s USING (item)
WHERE len(items) >= 2 GROUP BY items, f.support HAVING cohesion >= 0.25
"""


def purchase_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine sequential patterns of two or three products bought on different days.

    Minimum support is 2% of customers, and at least 5.
    """
    purchases = read_table(spark, data_dir, "purchases")
    min_support = Share(one_in=50, at_least=5)
    return mine_frequent_paths(
        purchases, "customer_id", "sold_on", "product_id", min_support
    ).select(
        itemset_to_string("path").alias("product_path"),
        itemset_size("path").alias("path_length"),
        col("support").alias("customers"),
    )


PURCHASE_PATHS_SQL = f"""
WITH RECURSIVE {sql.PURCHASE_BASKET_ITEMS_CTE},
needed AS (SELECT greatest(5, ceil(count(DISTINCT customer_id) / 50)) FROM cells),
walks AS (
    SELECT customer_id, []::VARCHAR[] AS path, min(sold_on) - 1 AS reached FROM cells GROUP BY 1
    UNION ALL
    SELECT w.customer_id, list_append(path, item), min(sold_on)
    FROM walks w JOIN cells c ON c.customer_id = w.customer_id AND sold_on > reached
    WHERE len(path) < 3
    GROUP BY w.customer_id, path, item
    QUALIFY count(*) OVER (PARTITION BY path, item) >= (FROM needed)
)
SELECT array_to_string(path, ',') AS product_path, len(path) AS path_length, count(*) AS customers
FROM walks WHERE len(path) >= 2 GROUP BY path
"""
