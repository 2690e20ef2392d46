"""Association rules between products."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, try_divide

from basketweave.functions.itemsets import itemset_to_string
from basketweave.operators.baskets import Baskets
from basketweave.operators.mining import mine
from basketweave.operators.rules import (
    complete_baskets,
    derive_rules,
    evaluate_rules,
    filter_productive_rules,
)
from basketweave.plans import sql
from basketweave.plans.inputs import (
    CUSTOMER_DAY_KEY,
    CUTOFF_DAY,
    DEFAULT_MIN_SUPPORT,
    load_customer_day_baskets,
)

_RULES_CTES = f"""
{sql.SUBSETS_CTE},
rules AS (
    SELECT p.part AS antecedent, p.item AS consequent, p.items AS whole, p.support,
           p.support / a.support AS confidence
    FROM parts p JOIN frequent a ON a.items = p.part WHERE confidence >= 0.5
)
"""


def _mine_association_rules(baskets: Baskets) -> DataFrame:
    return derive_rules(
        mine(baskets, DEFAULT_MIN_SUPPORT), baskets.count, min_confidence=0.5
    )


def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive association rules with confidence >= 0.5 from the frequent product itemsets."""
    return _mine_association_rules(
        load_customer_day_baskets(spark, data_dir)
    ).withColumn("antecedent", itemset_to_string("antecedent"))


ASSOCIATION_RULES_SQL = f"""
WITH RECURSIVE {sql.PURCHASE_BASKET_ITEMS_CTE}, {sql.ITEM_COUNTS_CTE}, {sql.build_frequent_itemsets_ctes(sql.USUAL_THRESHOLD)}, {_RULES_CTES}
SELECT array_to_string(antecedent, ',') AS antecedent, consequent, r.support, confidence,
       confidence * n / s.support AS lift
FROM rules r JOIN singles s ON s.item = consequent, total
"""


def productive_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the association rules in which every antecedent product increases the confidence."""
    rules = filter_productive_rules(
        _mine_association_rules(load_customer_day_baskets(spark, data_dir))
    )
    return rules.withColumn("antecedent", itemset_to_string("antecedent"))


PRODUCTIVE_RULES_SQL = f"""
WITH RECURSIVE {sql.PURCHASE_BASKET_ITEMS_CTE}, {sql.ITEM_COUNTS_CTE}, {sql.build_frequent_itemsets_ctes(sql.USUAL_THRESHOLD)}, {_RULES_CTES}
SELECT array_to_string(antecedent, ',') AS antecedent, consequent, r.support, confidence,
       confidence * n / s.support AS lift
FROM rules r JOIN singles s ON s.item = consequent, total
WHERE confidence > s.support / n AND NOT EXISTS (
    FROM rules g
    WHERE g.consequent = r.consequent AND g.confidence >= r.confidence
      AND len(g.antecedent) < len(r.antecedent) AND list_has_all(r.antecedent, g.antecedent)
)
"""


def basket_completions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest up to three products missing from each basket, ranked by rule confidence."""
    baskets = load_customer_day_baskets(spark, data_dir)
    completions = complete_baskets(
        baskets, _mine_association_rules(baskets), suggestions=3
    )
    return completions.selectExpr(
        *CUSTOMER_DAY_KEY, "place", "item AS product_id", "score"
    )


BASKET_COMPLETIONS_SQL = f"""
WITH RECURSIVE {sql.PURCHASE_BASKET_ITEMS_CTE}, {sql.build_frequent_itemsets_ctes(sql.USUAL_THRESHOLD)}, {_RULES_CTES},
proposals AS (
    SELECT basket, consequent AS item, max(confidence) AS score
    FROM frequent_hits JOIN rules ON antecedent = items GROUP BY ALL
)
SELECT sold_on, customer_id,
       row_number() OVER (PARTITION BY basket ORDER BY score DESC, item) AS place,
       item AS product_id, score
FROM proposals ANTI JOIN cells USING (basket, item)
JOIN (SELECT DISTINCT basket, sold_on, customer_id FROM cells) USING (basket)
QUALIFY place <= 3
"""


def rule_holdout_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine rules from baskets before the cutoff day and evaluate them on the remaining baskets."""
    baskets = load_customer_day_baskets(spark, data_dir)
    is_train = col("sold_on") < CUTOFF_DAY
    return evaluate_rules(
        baskets.where(~is_train), _mine_association_rules(baskets.where(is_train))
    ).select(
        itemset_to_string("antecedent").alias("antecedent"),
        "consequent",
        "confidence",
        col("fired").alias("test_fired"),
        col("hits").alias("test_hits"),
        try_divide("hits", "fired").alias("test_confidence"),
    )


RULE_HOLDOUT_CHECK_SQL = f"""
WITH RECURSIVE {sql.PURCHASE_BASKET_ITEMS_CTE},
earlier AS (FROM cells WHERE sold_on < '{CUTOFF_DAY}'),
later AS (FROM cells WHERE sold_on >= '{CUTOFF_DAY}'),
{sql.build_frequent_itemsets_ctes(sql.USUAL_THRESHOLD, cells="earlier")}, {_RULES_CTES}, {sql.held("frequent", "later")},
tested AS (SELECT items, count(*) AS baskets FROM held GROUP BY items)
SELECT array_to_string(antecedent, ',') AS antecedent, consequent, confidence,
       coalesce(fired.baskets, 0) AS test_fired, coalesce(hit.baskets, 0) AS test_hits,
       test_hits / fired.baskets AS test_confidence
FROM rules
LEFT JOIN tested fired ON fired.items = antecedent LEFT JOIN tested hit ON hit.items = whole
"""
