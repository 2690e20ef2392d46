"""Machine learning and summarization queries over customer baskets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from basketweave.functions.itemsets import itemset_to_string
from basketweave.models.embeddings import train_item_embeddings
from basketweave.models.missions import cluster_profiles, build_department_profiles
from basketweave.models.recommend import forecast_next_basket, recommend_new_items
from basketweave.models.response import build_itemset_features, predict_response
from basketweave.operators.baskets import Baskets
from basketweave.operators.compression import greedy_cover
from basketweave.operators.mining import mine
from basketweave.operators.zoning import assign_zones
from basketweave.plans.inputs import (
    CUSTOMER_DAY_KEY,
    CUTOFF_DAY,
    DEFAULT_MIN_SUPPORT,
    load_customer_day_baskets,
)
from basketweave.sources.tables import read_table
from basketweave.staging import join_staged_table, stage


def summary_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select 12 frequent itemsets, each covering the most uncovered basket items."""
    baskets = load_customer_day_baskets(spark, data_dir)
    candidates = mine(baskets, DEFAULT_MIN_SUPPORT).where("size(items) >= 2")
    selected = greedy_cover(baskets, candidates, picks=12)
    return selected.select(
        "place", itemset_to_string("items").alias("itemset"), "support", "new_cells"
    )


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten products new to each customer, based on purchases before the cutoff day."""
    train_purchases = read_table(spark, data_dir, "purchases").where(
        col("sold_on") < CUTOFF_DAY
    )
    recommendations = recommend_new_items(
        Baskets.from_rows(train_purchases, ["customer_id"], "product_id"), count=10
    )
    return recommendations.selectExpr(
        "customer_id", "place", "item AS product_id", "score"
    )


def next_basket_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict ten products per customer with at least 3 baskets, holding out the latest basket."""
    purchases = (
        read_table(spark, data_dir, "purchases")
        .select(*CUSTOMER_DAY_KEY, "product_id")
        .dropna()
    )
    holdout_keys = stage(
        purchases.groupBy("customer_id")
        .agg(
            expr("max(sold_on) AS sold_on"), expr("count(DISTINCT sold_on) AS baskets")
        )
        .where("baskets >= 3")
    )
    train_purchases = join_staged_table(
        purchases, holdout_keys, CUSTOMER_DAY_KEY, "left_anti"
    )
    baskets = Baskets.from_rows(train_purchases, CUSTOMER_DAY_KEY, "product_id")
    predictions = forecast_next_basket(
        baskets, "customer_id", holdout_keys.df, count=10
    )
    return predictions.selectExpr("customer_id", "place", "item AS product_id", "score")


def offer_response_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each household's probability of accepting the offer.

    Labels are held out for customer IDs divisible by 5.
    """
    split_expr = """
        CASE WHEN took_offer IN (0, 1) THEN if(customer_id % 5 = 0, 'test', 'train')
             ELSE 'unlabelled' END
    """
    households = (
        read_table(spark, data_dir, "households")
        .withColumn("subset", expr(split_expr))
        .selectExpr(
            "customer_id", "subset", "if(subset = 'train', took_offer, NULL) AS label"
        )
    )
    features = build_itemset_features(
        load_customer_day_baskets(spark, data_dir), "customer_id", DEFAULT_MIN_SUPPORT
    )
    return predict_response(households, features, "customer_id").drop("label")


def basket_missions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster baskets into eight shopping missions (trip types) by department mix."""
    basket_items = read_table(spark, data_dir, "purchases").selectExpr(
        *CUSTOMER_DAY_KEY, "product_id AS item"
    )
    products = read_table(spark, data_dir, "products")
    products = products.selectExpr("product_id AS item", "department")
    missions = cluster_profiles(
        build_department_profiles(basket_items, CUSTOMER_DAY_KEY, products), clusters=8
    )
    return missions.selectExpr(
        *CUSTOMER_DAY_KEY,
        "kept_items AS kept_products",
        "cluster AS mission",
        "squared_distance"
    )


def picking_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign products to eight load-balanced picking zones so that baskets span few zones."""
    zones = assign_zones(load_customer_day_baskets(spark, data_dir), zones=8)
    return zones.selectExpr("item AS product_id", "support", "bigint(zone) AS zone_id")


def product_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a 32-dimensional, unit-length embedding for each product in at least 20 baskets."""
    embeddings = train_item_embeddings(
        load_customer_day_baskets(spark, data_dir), min_support=20, dimensions=32
    )
    return embeddings.withColumnRenamed("item", "product_id")
