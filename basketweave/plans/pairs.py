"""Pairwise affinity and similarity queries for products, businesses and users."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from basketweave.operators.affinity import (
    find_negatively_associated_pairs,
    symmetrize_pairs,
    find_similar_items,
    with_affinity,
)
from basketweave.operators.ordering import top_n_per_group
from basketweave.operators.pairs import frequent_pairs
from basketweave.plans import sql
from basketweave.plans.inputs import (
    load_user_baskets,
    load_customer_day_baskets,
    load_business_baskets,
)
from basketweave.sources.tables import read_table


def _build_similar_pairs_ctes(min_support: int) -> str:
    """Build CTEs for ``alike(a, b, shared, jaccard)``, the pairs with Jaccard similarity >= 0.5.

    Each item in a pair must meet ``min_support``.
    """
    return f"""
active AS (
    SELECT basket, item, count(*) OVER (PARTITION BY item) AS size FROM cells
    QUALIFY size >= {min_support}
),
alike AS (
    SELECT x.item AS a, y.item AS b, count(*) AS shared,
           shared / (x.size + y.size - shared) AS jaccard
    FROM active x JOIN active y ON x.basket = y.basket AND x.item < y.item
    GROUP BY x.item, y.item, x.size, y.size HAVING jaccard >= 0.5
)
"""


def pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lift, Jaccard similarity and phi for product pairs in at least 5 baskets."""
    baskets = load_customer_day_baskets(spark, data_dir)
    return with_affinity(frequent_pairs(baskets, 5), baskets.count).selectExpr(
        "item_a AS product_a",
        "item_b AS product_b",
        "support",
        "lift",
        "jaccard",
        "phi",
    )


PAIR_AFFINITY_SQL = f"""
WITH {sql.PURCHASE_BASKET_ITEMS_CTE}, {sql.ITEM_COUNTS_CTE}, {sql.ORDERED_PAIRS_CTE},
counts AS (
    SELECT a, b, p.support, x.support::DOUBLE AS x, y.support::DOUBLE AS y
    FROM pairs p JOIN singles x ON x.item = a JOIN singles y ON y.item = b
    WHERE a < b AND p.support >= 5
)
SELECT a AS product_a, b AS product_b, support, support * n / (x * y) AS lift,
       support / (x + y - support) AS jaccard,
       (support * n - x * y) / nullif(sqrt(x * y * (n - x) * (n - y)), 0) AS phi
FROM counts, total
"""


def substitute_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs in the same subclass with expected support >= 5 and lift <= 0.5."""
    item_classes = read_table(spark, data_dir, "products")
    item_classes = item_classes.selectExpr(
        "product_id AS item", "subclass AS item_class"
    )
    pairs = find_negatively_associated_pairs(
        load_customer_day_baskets(spark, data_dir),
        item_classes,
        min_expected=5,
        times_rarer=2,
    )
    return pairs.selectExpr(
        "items[0] AS product_a",
        "items[1] AS product_b",
        "item_class AS subclass",
        "support",
        "expected",
    )


SUBSTITUTE_PRODUCTS_SQL = f"""
WITH {sql.PURCHASE_BASKET_ITEMS_CTE}, {sql.ITEM_COUNTS_CTE}, {sql.ORDERED_PAIRS_CTE},
members AS (SELECT item, subclass, support FROM singles JOIN products ON product_id = item)
SELECT x.item AS product_a, y.item AS product_b, x.subclass, coalesce(p.support, 0) AS support,
       x.support * y.support / n AS expected
FROM members x JOIN members y ON x.subclass = y.subclass AND x.item < y.item
LEFT JOIN pairs p ON a = x.item AND b = y.item, total
WHERE x.support * y.support >= greatest(5, 2 * coalesce(p.support, 0)) * n
"""


def also_visited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five co-visited businesses per business, with at least 2 shared users."""
    directed_pairs = symmetrize_pairs(
        frequent_pairs(load_user_baskets(spark, data_dir), 2)
    )
    return top_n_per_group(
        directed_pairs, ["item"], [desc("support"), "other"], 5
    ).selectExpr(
        "item AS business_id",
        "place",
        "other AS other_id",
        "support AS shared_users",
        "support / item_support AS confidence",
    )


ALSO_VISITED_SQL = f"""
WITH {sql.USER_BASKET_ITEMS_CTE}, {sql.ITEM_COUNTS_CTE}, {sql.ORDERED_PAIRS_CTE}
SELECT a AS business_id, row_number() OVER (PARTITION BY a ORDER BY p.support DESC, b) AS place,
       b AS other_id, p.support AS shared_users, p.support / s.support AS confidence
FROM pairs p JOIN singles s ON s.item = a WHERE p.support >= 2 QUALIFY place <= 5
"""


def similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs with Jaccard similarity >= 0.5 among users who visited at least 9 businesses."""
    # Treat all but small businesses as wide baskets, so prefix filtering runs before pairing.
    business_baskets = load_business_baskets(spark, data_dir).narrowed(64)
    pairs = find_similar_items(business_baskets, Fraction(1, 2), min_support=9)
    return pairs.selectExpr(
        "item_a AS user_a",
        "item_b AS user_b",
        "support AS shared_businesses",
        "jaccard",
    )


SIMILAR_USERS_SQL = f"""
WITH {sql.BUSINESS_BASKET_ITEMS_CTE}, {_build_similar_pairs_ctes(9)}
SELECT a AS user_a, b AS user_b, shared AS shared_businesses, jaccard FROM alike
"""


def approx_similar_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find possible duplicate businesses: at least 5 users each and Jaccard similarity >= 0.5.

    A few false negatives would be acceptable, but the result is exact. The exact join costs no more
    than MinHash banding, where one user who visits every business can cause severe bucket skew.
    """
    pairs = find_similar_items(
        load_user_baskets(spark, data_dir), Fraction(1, 2), min_support=5
    )
    return pairs.selectExpr(
        "item_a AS business_a",
        "item_b AS business_b",
        "jaccard AS estimated_similarity",
    )


APPROX_SIMILAR_BUSINESSES_SQL = f"""
WITH {sql.USER_BASKET_ITEMS_CTE}, {_build_similar_pairs_ctes(5)}
SELECT a AS business_a, b AS business_b, jaccard AS estimated_similarity FROM alike
"""
