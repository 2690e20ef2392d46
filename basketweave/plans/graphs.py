"""Graph analyses of the visits table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from basketweave.operators.affinity import symmetrize_pairs
from basketweave.operators.graph import bipartite_core, connected_components, page_rank
from basketweave.operators.pairs import frequent_pairs
from basketweave.plans import sql
from basketweave.plans.inputs import load_user_baskets, load_business_baskets
from basketweave.sources.tables import read_table
from basketweave.staging import checkpoint_reliably, shuffle_join


def dense_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges of the bipartite core with user degree >= 9 and business degree >= 3."""
    visits = read_table(spark, data_dir, "visits")
    return bipartite_core(
        visits, "user_id", "business_id", min_left=9, min_right=3
    ).selectExpr(
        "user_id",
        "business_id",
        "left_degree AS user_degree",
        "right_degree AS business_degree",
    )


DENSE_CORE_SQL = f"""
WITH RECURSIVE {sql.USER_BASKET_ITEMS_CTE},
peeled AS (
    SELECT basket, item, 0::BIGINT AS user_degree, 0::BIGINT AS business_degree, false AS stable
    FROM cells
    UNION ALL
    SELECT *, bool_and(businesses >= 9 AND users >= 3) OVER ()
    FROM (
        SELECT basket, item, count(*) OVER (PARTITION BY basket) AS businesses,
               count(*) OVER (PARTITION BY item) AS users
        FROM peeled WHERE NOT stable
    )
    QUALIFY businesses >= 9 AND users >= 3
)
SELECT basket AS user_id, item AS business_id, user_degree, business_degree FROM peeled WHERE stable
"""


def user_circles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of users, where an edge means at least 9 shared businesses."""
    user_pairs = frequent_pairs(load_business_baskets(spark, data_dir), 9)
    edges = checkpoint_reliably(user_pairs.select("item_a", "item_b"))
    components = connected_components(edges)
    sizes = components.groupBy("component").agg(expr("count(*) AS circle_size"))
    endpoints = edges.selectExpr("stack(2, item_a, item_b) AS node")
    degrees = endpoints.groupBy("node").agg(expr("count(*) AS links"))
    return shuffle_join(
        shuffle_join(components, sizes, ["component"]), degrees, ["node"]
    ).selectExpr("node AS user_id", "component AS circle_id", "circle_size", "links")


USER_CIRCLES_SQL = f"""
WITH RECURSIVE {sql.BUSINESS_BASKET_ITEMS_CTE},
active AS (FROM cells QUALIFY count(*) OVER (PARTITION BY item) >= 9),
linked AS (
    SELECT x.item AS a, y.item AS b FROM active x JOIN active y USING (basket)
    WHERE a <> b GROUP BY ALL HAVING count(*) >= 9
),
reached AS (
    SELECT a, a AS b FROM linked UNION SELECT r.a, l.b FROM reached r JOIN linked l ON l.a = r.b
)
SELECT a AS user_id, circle_id, count(*) OVER (PARTITION BY circle_id) AS circle_size, links
FROM (SELECT a, min(b) AS circle_id FROM reached GROUP BY a)
JOIN (SELECT a, count(*) AS links FROM linked GROUP BY a) USING (a)
"""


def business_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run 20 PageRank iterations on businesses, with edges weighted by shared users (at least 3)."""
    edges = symmetrize_pairs(frequent_pairs(load_user_baskets(spark, data_dir), 3))
    ranks = page_rank(edges.select("item", "other", "support"), iterations=20)
    return ranks.selectExpr("node AS business_id", "degree AS neighbours", "score")


BUSINESS_RANK_SQL = f"""
WITH RECURSIVE {sql.USER_BASKET_ITEMS_CTE}, {sql.ORDERED_PAIRS_CTE},
flows AS (
    SELECT a, b, support / sum(support) OVER (PARTITION BY a) AS share FROM pairs WHERE support >= 3
),
ranks AS (
    SELECT 0 AS step, a AS node, count(*) AS neighbours, 1 / count(*) OVER () AS score
    FROM flows GROUP BY a
    UNION ALL
    SELECT step + 1, b, count(*), 0.15 / count(*) OVER () + 0.85 * sum(score * share)
    FROM ranks JOIN flows ON a = node WHERE step < 20 GROUP BY step, b
)
SELECT node AS business_id, neighbours, score FROM ranks WHERE step = 20
"""
