"""Search space analysis: candidate generation, the negative border and support threshold sweeps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from basketweave.functions.itemsets import itemset_to_string, itemset_columns
from basketweave.operators import lattice
from basketweave.operators.pairs import frequent_pairs
from basketweave.operators.profiles import sweep_thresholds
from basketweave.operators.supports import Share
from basketweave.plans import sql
from basketweave.plans.inputs import DEFAULT_MIN_SUPPORT, load_customer_day_baskets

# Apriori pruning: a k-item candidate survives if all k of its (k-1)-subsets are frequent,
# i.e. all of them took part in the self-join that generated it.
_CANDIDATE_CTES = f"""
{sql.SUBSETS_CTE},
unions AS (
    SELECT list_sort(list_append(x.items, y.item)) AS items,
           count(DISTINCT x.items) = len(any_value(x.items)) + 1 AS survives
    FROM parts x JOIN parts y ON x.part = y.part AND x.item <> y.item
    GROUP BY 1
)
"""


def candidate_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate candidate triples from frequent product pairs, with pruning status and support."""
    baskets = load_customer_day_baskets(spark, data_dir)
    min_support = DEFAULT_MIN_SUPPORT.of(baskets.count)
    pairs = frequent_pairs(baskets, min_support).selectExpr(
        "array(item_a, item_b) AS items"
    )
    triples = lattice.mine_next_level(baskets, pairs, min_support)
    return triples.select(
        itemset_to_string("items").alias("itemset"), "survives", "support", "frequent"
    )


CANDIDATE_TRIPLES_SQL = f"""
WITH RECURSIVE {sql.PURCHASE_BASKET_ITEMS_CTE}, {sql.build_frequent_itemsets_ctes(sql.USUAL_THRESHOLD)}, {_CANDIDATE_CTES},
triples AS (FROM unions WHERE len(items) = 3),
{sql.held("(FROM triples WHERE survives)")}
SELECT array_to_string(items, ',') AS itemset, survives,
       CASE WHEN survives THEN count(basket) END AS support,
       count(basket) >= {sql.USUAL_THRESHOLD} AS frequent
FROM triples LEFT JOIN held USING (items), total
GROUP BY items, survives, n
"""


def level_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count candidates before and after pruning, and frequent itemsets, for each itemset size."""
    baskets = load_customer_day_baskets(spark, data_dir)
    return lattice.level_statistics(baskets, DEFAULT_MIN_SUPPORT.of(baskets.count))


LEVEL_STATISTICS_SQL = f"""
WITH RECURSIVE {sql.PURCHASE_BASKET_ITEMS_CTE}, {sql.build_frequent_itemsets_ctes(sql.USUAL_THRESHOLD)}, {_CANDIDATE_CTES},
formed AS (FROM unions UNION SELECT [item], true FROM cells)
SELECT set_size,
       (SELECT count(*) FROM formed WHERE len(items) = set_size) AS formed,
       (SELECT count(*) FROM formed WHERE len(items) = set_size AND survives) AS after_pruning,
       (SELECT count(*) FROM frequent WHERE len(items) = set_size) AS frequent_sets
FROM (SELECT unnest(range(1, coalesce(max(len(items)), 0) + 2)) AS set_size FROM frequent)
"""


def negative_border(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimal infrequent product itemsets and their ``shortfall`` from minimum support.

    Minimum support is 1% of baskets, and at least 8.
    """
    baskets = load_customer_day_baskets(spark, data_dir)
    min_support = Share(one_in=100, at_least=8).of(baskets.count)
    border = lattice.negative_border(baskets, min_support)
    return border.select(
        *itemset_columns(), "support", expr(f"{min_support} - support AS shortfall")
    )


NEGATIVE_BORDER_SQL = f"""
WITH RECURSIVE {sql.PURCHASE_BASKET_ITEMS_CTE}, {sql.build_frequent_itemsets_ctes("greatest(8, ceil(n / 100))")}, {_CANDIDATE_CTES},
border AS (
    (SELECT items FROM unions WHERE survives UNION SELECT [item] FROM cells)
    EXCEPT SELECT items FROM frequent
),
{sql.held("border")}
SELECT {sql.ITEMSET_COLUMNS}, count(basket) AS support,
       greatest(8, ceil(n / 100))::BIGINT - count(basket) AS shortfall
FROM border LEFT JOIN held USING (items), total
GROUP BY items, n
"""


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count frequent itemsets and covered baskets by itemset size at five support thresholds."""
    thresholds = [Share(divisor, at_least=5) for divisor in (100, 250, 500, 1000, 2000)]
    sweep = sweep_thresholds(load_customer_day_baskets(spark, data_dir), thresholds)
    return sweep.withColumnRenamed("one_in", "divisor")


THRESHOLD_SWEEP_SQL = f"""
WITH RECURSIVE {sql.PURCHASE_BASKET_ITEMS_CTE}, {sql.build_frequent_itemsets_ctes("greatest(5, ceil(n / 2000))")},
steps AS (
    SELECT divisor, greatest(5, ceil(n / divisor))::BIGINT AS min_support
    FROM (SELECT unnest([100, 250, 500, 1000, 2000])::BIGINT AS divisor), total
)
SELECT divisor, len(items) AS set_size, min_support,
       count(DISTINCT items) AS itemsets, count(DISTINCT basket) AS baskets_covered
FROM frequent JOIN frequent_hits USING (items) JOIN steps ON support >= min_support
GROUP BY ALL
"""
