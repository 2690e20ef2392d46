"""Derive, apply and evaluate association rules."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr, lit, monotonically_increasing_id

from basketweave.operators.baskets import Baskets
from basketweave.operators.containment import containing, count_supports
from basketweave.operators.ordering import top_n_per_group
from basketweave.staging import (
    checkpoint_reliably,
    join_staged_table,
    shuffle_join,
    stage,
)


def derive_rules(
    itemsets: DataFrame, basket_count: int, min_confidence: float
) -> DataFrame:
    """Derive rules by splitting each itemset into an ``antecedent`` and one ``consequent`` item.

    Each rule includes the full itemset's ``support``, plus its ``confidence`` and ``lift``.
    """
    staged_itemsets = stage(itemsets.select("items", "support"))
    candidate_rules = (
        staged_itemsets.df.where("size(items) >= 2")
        .selectExpr("items", "support", "explode(items) AS consequent")
        .selectExpr(
            "array_remove(items, consequent) AS antecedent", "consequent", "support"
        )
    )
    antecedents = staged_itemsets.view(
        staged_itemsets.df.toDF("antecedent", "antecedent_support")
    )
    consequents = staged_itemsets.where("size(items) = 1").select(
        expr("items[0] AS consequent"), expr("support AS consequent_support")
    )
    return (
        join_staged_table(
            join_staged_table(candidate_rules, antecedents, ["antecedent"]),
            consequents,
            ["consequent"],
        )
        .withColumn("confidence", expr("support / antecedent_support"))
        .where(col("confidence") >= min_confidence)
        .selectExpr(
            "antecedent",
            "consequent",
            "support",
            "confidence",
            f"confidence / (consequent_support / {basket_count}) AS lift",
        )
    )


def filter_productive_rules(rules: DataFrame) -> DataFrame:
    """Keep rules with higher confidence than every more general rule for the same consequent.

    A rule is more general if its antecedent is a proper subset. Improving on the empty antecedent
    requires a lift above 1 (Bayardo et al., 1999). The dropped rules are redundant.
    """
    rules = checkpoint_reliably(rules.withColumn("rule", monotonically_increasing_id()))
    specific_rules = Baskets.from_arrays(
        rules, ["rule", "consequent", "confidence"], "antecedent"
    )
    general_rules = rules.selectExpr(
        "consequent",
        "antecedent AS items",
        "rule AS rival",
        "confidence AS rival_confidence",
    )
    redundant_rules = containing(specific_rules, general_rules, by=["consequent"])
    redundant_rules = redundant_rules.where(
        "rival != rule AND rival_confidence >= confidence"
    ).select("rule")
    productive_rules = shuffle_join(
        rules.where("lift > 1"), redundant_rules.distinct(), ["rule"], "left_anti"
    )
    return productive_rules.drop("rule")


def complete_baskets(baskets: Baskets, rules: DataFrame, suggestions: int) -> DataFrame:
    """Recommend the top missing items for each basket.

    Returns each ``item`` with its rank (``place``) and ``score``. The score is the highest
    confidence among the rules that match the basket and have the item as their consequent.
    """
    matched_rules = containing(
        baskets, rules.selectExpr("antecedent AS items", "consequent", "confidence")
    )
    candidates = matched_rules.select(
        *baskets.key, expr("consequent AS item"), "confidence"
    )
    # Give items already in the basket an infinite score to drop them after the same aggregation.
    existing_items = baskets.cells().withColumn("confidence", lit(float("inf")))
    scores = (
        candidates.union(existing_items)
        .groupBy(*baskets.key, "item")
        .agg(expr("max(confidence) AS score"))
        .where("score <= 1")
    )
    return top_n_per_group(scores, baskets.key, [desc("score"), "item"], suggestions)


def evaluate_rules(baskets: Baskets, rules: DataFrame) -> DataFrame:
    """Add basket counts for each rule's antecedent (``fired``) and full itemset (``hits``)."""
    full_itemset = expr("sort_array(array_append(antecedent, consequent))")
    scored_rules = checkpoint_reliably(rules.withColumn("whole", full_itemset))
    itemsets = scored_rules.selectExpr("explode(array(antecedent, whole)) AS items")
    supports = stage(count_supports(baskets, itemsets))
    for itemset_col, count_col in (("antecedent", "fired"), ("whole", "hits")):
        scored_rules = join_staged_table(
            scored_rules,
            supports.view(supports.df.toDF(itemset_col, count_col)),
            [itemset_col],
            "left",
        )
    return scored_rules.fillna(0, ["fired", "hits"]).drop("whole")
