"""Tests for the ML models, including evaluation on held-out data."""

from collections import Counter, defaultdict
from itertools import combinations

import numpy
import pytest

from basketweave.models.missions import cluster_profiles, build_department_profiles
from basketweave.models.recommend import recommend_new_items
from basketweave.models.response import predict_response
from basketweave.plans import estimates, learning, streams
from basketweave.plans.inputs import CUTOFF_DAY
from tests.helpers import connect_duckdb, make_baskets, collect_sorted_rows
from tests.odd_tables import write_tables


@pytest.fixture(scope="module")
def baskets(data_dir):
    """Return the set of purchased products for each (customer, day)."""
    query = """
        SELECT customer_id, sold_on, list(DISTINCT product_id) FROM purchases
        WHERE sold_on IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL
        GROUP BY ALL
    """
    rows = connect_duckdb(data_dir).sql(query).fetchall()
    return {(customer, day): set(products) for customer, day, products in rows}


def collect_ranked_recommendations(recommendations_df):
    """Return each customer's recommended products, asserting there are ten, ranked by descending score."""
    rows_by_customer = defaultdict(list)
    for customer, *entry in collect_sorted_rows(recommendations_df):
        rows_by_customer[customer].append(entry)
    recommendations = {}
    for customer, entries in rows_by_customer.items():
        ranks, products, scores = zip(*entries, strict=True)
        assert list(ranks) == list(range(1, 11)) and len(set(products)) == 10
        assert list(scores) == sorted(scores, reverse=True)
        recommendations[customer] = set(products)
    return recommendations


def rank_by_popularity(product_sets):
    counts = Counter(product for products in product_sets for product in products)
    return sorted(counts, key=lambda product: (-counts[product], product))


def test_recommendations_outperform_popularity_baseline(spark, data_dir, baskets):
    train = defaultdict(set)
    held_out = defaultdict(set)
    for (customer, day), products in baskets.items():
        (train if day < CUTOFF_DAY else held_out)[customer] |= products
    recommendations = collect_ranked_recommendations(
        learning.product_recommendations(spark, data_dir)
    )
    assert recommendations.keys() == train.keys()
    assert all(
        recommendations[customer].isdisjoint(purchased)
        for customer, purchased in train.items()
    )

    popular_products = rank_by_popularity(train.values())
    hits = baseline_hits = 0
    for customer, purchased in train.items():
        baseline = [
            product
            for product in popular_products[: len(purchased) + 10]
            if product not in purchased
        ][:10]
        baseline_hits += len(held_out[customer].intersection(baseline))
        hits += len(held_out[customer] & recommendations[customer])
    assert hits >= 1.2 * baseline_hits


def test_recommendations_fall_back_to_popular_items(spark, either_limits):
    histories = make_baskets(
        spark, {"all": "abcdef", "most": "abcde", "two": "ab", "one": "f"}
    )
    recommendations = collect_sorted_rows(
        recommend_new_items(histories, count=2), "basket", "place", "item"
    )
    assert recommendations == [
        ("most", 1, "f"),
        ("one", 1, "a"),
        ("one", 2, "b"),
        ("two", 1, "c"),
        ("two", 2, "d"),
    ]


def test_forecast_outperforms_best_seller_baseline(spark, data_dir, baskets):
    days_by_customer = defaultdict(list)
    for customer, day in baskets:
        days_by_customer[customer].append(day)
    held_out = {
        (customer, max(days))
        for customer, days in days_by_customer.items()
        if len(days) >= 3
    }
    predictions = collect_ranked_recommendations(
        learning.next_basket_forecast(spark, data_dir)
    )
    assert predictions.keys() == {customer for customer, _ in held_out}

    best_sellers = rank_by_popularity(
        baskets[key] for key in baskets.keys() - held_out
    )[:10]
    hits = sum(len(baskets[key] & predictions[key[0]]) for key in held_out)
    assert hits >= 1.3 * sum(
        len(baskets[key].intersection(best_sellers)) for key in held_out
    )


def test_offer_model_meets_auc_threshold_on_held_out_households(spark, large_data_dir):
    households = connect_duckdb(large_data_dir).sql(
        "SELECT customer_id, took_offer FROM households"
    )
    labels = dict(households.fetchall())
    predictions = collect_sorted_rows(
        learning.offer_response_model(spark, large_data_dir)
    )
    assert [customer for customer, *_ in predictions] == sorted(labels)
    assert all(0 <= probability <= 1 for *_, probability in predictions)

    test_scores = {
        customer: score for customer, split, score in predictions if split == "test"
    }
    assert test_scores.keys() == {
        c for c, label in labels.items() if label in (0, 1) and c % 5 == 0
    }
    negative_scores = numpy.array(
        [score for customer, score in test_scores.items() if labels[customer] == 0]
    )
    positive_scores = numpy.array(
        [score for customer, score in test_scores.items() if labels[customer] == 1]
    )
    auc = (numpy.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2
    assert auc >= 0.68


def test_mission_clusters_explain_department_profile_variance(spark, data_dir, baskets):
    query = "SELECT product_id, department FROM products WHERE department IS NOT NULL"
    department_by_product = dict(connect_duckdb(data_dir).sql(query).fetchall())
    department_counts = {
        key: Counter(
            department_by_product[product]
            for product in products
            if product in department_by_product
        )
        for key, products in baskets.items()
    }
    result_df = learning.basket_missions(spark, data_dir)
    rows = collect_sorted_rows(
        result_df,
        "customer_id",
        "sold_on",
        "kept_products",
        "mission",
        "squared_distance",
    )
    expected_sizes = [
        (*key, counts.total()) for key, counts in department_counts.items() if counts
    ]
    assert [row[:3] for row in rows] == sorted(expected_sizes)

    departments = set(department_by_product.values())
    profiles = numpy.array(
        [[department_counts[row[:2]][d] / row[2] for d in departments] for row in rows]
    )
    missions, distances = numpy.array([row[3:] for row in rows]).T
    assert set(missions) == set(range(8))
    for mission in range(8):
        members = profiles[missions == mission]
        expected = ((members - members.mean(axis=0)) ** 2).sum(axis=1)
        assert distances[missions == mission] == pytest.approx(expected, abs=1e-9)
    assert distances.sum() <= 0.7 * ((profiles - profiles.mean(axis=0)) ** 2).sum()


def test_co_purchased_products_have_similar_embeddings(spark, data_dir, baskets):
    supports = Counter(product for products in baskets.values() for product in products)
    rows = collect_sorted_rows(learning.product_vectors(spark, data_dir))
    assert [row[:2] for row in rows] == sorted(
        (p, n) for p, n in supports.items() if n >= 20
    )
    vectors = {product: numpy.array(embedding) for product, _, embedding in rows}
    matrix = numpy.array(list(vectors.values()))
    assert matrix.shape[1] == 32 and numpy.linalg.norm(matrix, axis=1) == pytest.approx(
        1
    )

    pair_counts = Counter(
        pair
        for basket in baskets.values()
        for pair in combinations(sorted(basket & vectors.keys()), 2)
    )
    associated_pairs = [
        (a, b)
        for (a, b), n in pair_counts.items()
        if 4 * n >= max(supports[a], supports[b])
    ]
    mean_similarity = (matrix @ matrix.T)[numpy.triu_indices(len(matrix), 1)].mean()
    assert (
        numpy.mean([vectors[a] @ vectors[b] for a, b in associated_pairs])
        >= mean_similarity + 0.3
    )


@pytest.mark.parametrize("empty", [False, True], ids=["odd rows", "no rows"])
@pytest.mark.parametrize(
    "analysis",
    [
        learning.summary_itemsets,
        learning.product_recommendations,
        learning.next_basket_forecast,
        learning.offer_response_model,
        learning.basket_missions,
        learning.product_vectors,
        learning.picking_zones,
        estimates.sampled_itemsets,
        estimates.watchlist_support_estimates,
        estimates.approx_item_reach,
        estimates.significant_itemsets,
        streams.stream_heavy_businesses,
    ],
)
def test_edge_case_inputs_produce_no_nulls(
    spark, scalable_steps, tmp_path, analysis, empty
):
    result_pdf = analysis(spark, write_tables(tmp_path, empty)).toPandas()
    assert result_pdf.empty == empty
    assert not result_pdf.isna().to_numpy().any()


def test_clustering_handles_high_cardinality_departments(spark):
    basket_items = spark.range(3003).selectExpr(
        "id div 3 AS basket", "string(id % 1500) AS item"
    )
    departments = spark.range(2000).selectExpr(
        "string(id) AS item", "string(-id) AS department"
    )
    missions = cluster_profiles(
        build_department_profiles(basket_items, ["basket"], departments), clusters=2
    )
    rows = collect_sorted_rows(missions, "kept_items", "squared_distance")
    assert len(rows) == 1001 and all(
        item_count == 3 and 0 <= distance < 1 / 3 for item_count, distance in rows
    )


def test_no_itemset_feature_is_dropped(spark):
    # Two customers share a large number of itemsets, so the only predictive itemset is the least frequent.
    common_itemsets_expr = "transform(sequence(1, 270000), n -> string(n))"
    itemsets_expr = f"if(id = 2, array('telling'), {common_itemsets_expr}) AS itemsets"
    features = spark.range(3).selectExpr("id", itemsets_expr)
    customers = spark.range(4).selectExpr("id", "int(id = 2) AS label")
    probabilities = dict(
        collect_sorted_rows(
            predict_response(customers, features, "id"), "id", "probability"
        )
    )
    assert probabilities[2] > probabilities[3] + 0.1
