"""Predict customer response to an offer from the itemsets in their baskets."""

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from basketweave.functions.itemsets import itemset_to_string
from basketweave.functions.vectors import sparse_vector
from basketweave.operators.baskets import Baskets
from basketweave.operators.containment import containing
from basketweave.operators.mining import mine
from basketweave.operators.ordering import with_row_number
from basketweave.operators.supports import Share
from basketweave.staging import (
    checkpoint_reliably,
    join_staged_table,
    shuffle_join,
    stage,
)


def build_itemset_features(
    baskets: Baskets, customer_col: str, min_support: Share
) -> DataFrame:
    """Collect the names of the frequent itemsets in each customer's baskets into ``itemsets``.

    A relative support threshold bounds the number of frequent itemsets, and thus the array length.
    """
    frequent_itemsets = mine(baskets, min_support)
    matches = containing(
        baskets,
        frequent_itemsets.select("items", itemset_to_string("items").alias("name")),
    )
    return matches.groupBy(customer_col).agg(expr("collect_set(name) AS itemsets"))


def predict_response(
    customers: DataFrame, features: DataFrame, customer_col: str
) -> DataFrame:
    """Add the ``probability`` that ``label`` is 1 to every row of ``customers``.

    Trains an L1-regularised logistic regression on the rows whose ``label`` is 0 or 1; all other
    rows must have a null label. Each itemset is one feature, and feature indices are stored in a
    table to support any number of them. If the training data has no features or lacks either
    class, every customer gets the Laplace-smoothed positive rate.
    """
    customer_itemsets = checkpoint_reliably(features).select(
        customer_col, expr("explode(itemsets) AS name")
    )
    vocabulary = with_row_number(customer_itemsets.select("name").distinct(), ["name"])
    feature_indices = stage(vocabulary.selectExpr("name", "int(place - 1) AS slot"))
    encoded = join_staged_table(customer_itemsets, feature_indices, ["name"]).groupBy(
        customer_col
    )
    encoded = encoded.agg(expr("sort_array(collect_set(slot)) AS slots"))
    dataset = shuffle_join(customers, encoded, [customer_col], "left")
    dataset = stage(
        dataset.withColumn("slots", expr("coalesce(slots, array())")),
        labelled="count(label)",
        positive="count_if(label = 1)",
        described="count_if(label IS NOT NULL AND size(slots) > 0)",
    )
    labelled_count = dataset.metrics["labelled"]
    positive_count = dataset.metrics["positive"]
    if not (0 < positive_count < labelled_count and dataset.metrics["described"]):
        return customers.withColumn(
            "probability", lit((positive_count + 1) / (labelled_count + 2))
        )

    # Scale the regularisation with the standard error of a feature's correlation with the label.
    reg_param = 0.6 / math.sqrt(labelled_count)
    estimator = LogisticRegression(
        regParam=reg_param, elasticNetParam=1.0, maxIter=25, tol=1e-4
    )
    feature_vector = sparse_vector(
        feature_indices.rows, col("slots"), expr("array_repeat(1, size(slots))")
    )
    model_input = dataset.df.withColumn("features", feature_vector)
    predictions = estimator.fit(model_input.where("label IS NOT NULL")).transform(
        model_input
    )
    return predictions.select(
        *customers.columns, vector_to_array("probability")[1].alias("probability")
    )
