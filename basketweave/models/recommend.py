"""New-item recommendations and next-basket prediction."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, explode, expr, lit

from basketweave.operators.affinity import symmetrize_pairs
from basketweave.operators.baskets import Baskets
from basketweave.operators.ordering import with_row_number, top_n_per_group
from basketweave.operators.pairs import frequent_pairs
from basketweave.operators.supports import Share, AggregationSpec, item_supports
from basketweave.staging import StagedTable, join_staged_table, shuffle_join, stage

# Minimum number of customers who must have bought both items for them to be neighbours.
_NEIGHBOUR_SUPPORT = Share(one_in=500, at_least=3)


def recommend_new_items(
    histories: Baskets, count: int, neighbours: int = 20
) -> DataFrame:
    """Recommend ``count`` unpurchased items per customer using item-based collaborative filtering.

    A history holds everything one customer has bought. Each purchased item adds its cosine
    similarity to the scores of its nearest ``neighbours``. Any remaining ranks are backfilled with
    popular items, which get negative scores.

    Returns the key columns, ``place`` (the rank), ``item`` and ``score``.
    """
    key = histories.key
    order = [desc("score"), "item"]
    similarities = symmetrize_pairs(
        frequent_pairs(histories, _NEIGHBOUR_SUPPORT)
    ).selectExpr(
        "item",
        "other",
        "support / sqrt(double(item_support) * other_support) AS similarity",
    )
    model = stage(
        top_n_per_group(
            similarities, ["item"], [desc("similarity"), "other"], neighbours
        )
    )

    # Decimal sums are order-independent, which keeps ties and ranks deterministic.
    candidates = join_staged_table(histories.cells(), model, ["item"]).select(
        *key, expr("other AS item"), expr("cast(similarity AS DECIMAL(8, 7)) AS score")
    )
    recommendations = stage(
        top_n_per_group(
            _score_unpurchased_items(candidates, histories), key, order, count
        )
    )
    if recommendations.rows == count * histories.count:
        return recommendations.df
    scored = recommendations.df.drop("place").union(
        _popular_fallback_items(histories, recommendations, count)
    )
    return top_n_per_group(scored, key, order, count)


def _score_unpurchased_items(candidates: DataFrame, histories: Baskets) -> DataFrame:
    purchased = histories.cells().withColumn("score", lit(None))
    return (
        candidates.union(purchased)
        .groupBy(*histories.key, "item")
        .agg(expr("double(sum(score)) AS score"), expr("some(score IS NULL) AS owned"))
        .where("NOT owned")
        .drop("owned")
    )


def _popular_fallback_items(
    histories: Baskets, recommendations: StagedTable, count: int
) -> DataFrame:
    """Return popular items to backfill customers with fewer than ``count`` recommendations.

    Items already purchased by or recommended to the customer are excluded.
    """
    key = histories.key
    complete_keys = recommendations.where(f"place = {count}").select(*key)
    incomplete = join_staged_table(histories.sizes(), complete_keys, key, "left_anti")
    candidate_ranks = incomplete.select(
        *key, expr(f"explode(sequence(1, basket_size + {count})) AS place")
    )
    popularity = with_row_number(item_supports(histories), [desc("support"), "item"])
    popular_items = shuffle_join(candidate_ranks, popularity, ["place"])
    excluded_items = join_staged_table(
        histories.cells().union(recommendations.df.select(*key, "item")),
        complete_keys,
        key,
        "left_anti",
    )
    return shuffle_join(
        popular_items, excluded_items, [*key, "item"], "left_anti"
    ).select(*key, "item", expr("double(-place) AS score"))


def forecast_next_basket(
    baskets: Baskets,
    customer_col: str,
    customers: DataFrame,
    count: int,
    prior_baskets: int = 5,
) -> DataFrame:
    """Predict each customer's most likely next ``item`` values, with ``place`` and ``score``.

    An item's score is the number of the customer's baskets that contain it, smoothed with a prior
    worth ``prior_baskets`` average baskets to handle customers with little history.
    """
    prior_expr = f"{prior_baskets} * support / {max(baskets.count, 1)} AS prior"
    priors = stage(item_supports(baskets).selectExpr("item", prior_expr))
    best_sellers = [
        row.item for row in priors.df.orderBy(desc("prior"), "item").take(count)
    ]

    purchase_counts = item_supports(baskets, AggregationSpec([customer_col])).select(
        customer_col, "item", "support"
    )
    purchase_counts = shuffle_join(
        purchase_counts, customers.select(customer_col), [customer_col], "left_semi"
    )
    fallback_items = customers.select(
        customer_col, explode(lit(best_sellers).cast("array<string>")), lit(0)
    )
    candidates = AggregationSpec([customer_col]).total(
        purchase_counts.union(fallback_items), "item"
    )
    scores = join_staged_table(candidates, priors, ["item"]).select(
        customer_col, "item", expr("support + prior AS score")
    )
    return top_n_per_group(scores, [customer_col], [desc("score"), "item"], count)
