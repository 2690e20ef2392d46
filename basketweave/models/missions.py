"""Shopping trip segmentation by clustering baskets on their department mix."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, inline, sha2, to_json, unhex

from basketweave.functions.vectors import sparse_vector
from basketweave.operators.ordering import with_row_number
from basketweave.staging import checkpoint_reliably, join_staged_table, stage


def build_department_profiles(
    basket_items: DataFrame, key: Sequence[str], departments: DataFrame
) -> DataFrame:
    """Compute each basket's ``kept_items`` count and ``profile`` of ``share`` by ``department``.

    ``basket_items`` has the key columns and ``item``, and ``departments`` maps each ``item`` to one
    ``department``. Items without a department are dropped. Profiles are sparse, listing only the
    departments in the basket, so any number of departments is supported.
    """
    items_with_department = join_staged_table(
        basket_items.dropna().distinct(), stage(departments.dropna()), ["item"]
    )
    counts = items_with_department.groupBy(*key, "department").count()
    share = "struct(c.department AS department, c.count / kept_items AS share)"
    return (
        counts.groupBy(*key)
        .agg(
            expr("sum(count) AS kept_items"),
            expr("sort_array(collect_list(struct(department, count))) AS counts"),
        )
        .select(*key, "kept_items", expr(f"transform(counts, c -> {share}) AS profile"))
    )


def cluster_profiles(profiles: DataFrame, clusters: int, seed: int = 0) -> DataFrame:
    """Add each row's ``cluster`` and its ``squared_distance`` to the cluster's mean ``profile``.

    K-means runs on sparse vectors of the distinct profiles, weighted by row count.
    """
    hashed_profiles = checkpoint_reliably(
        profiles.withColumn("_digest", unhex(sha2(to_json("profile"), 256)))
    )
    distinct_profiles = checkpoint_reliably(
        hashed_profiles.groupBy("_digest", "profile").count()
    )
    entries = distinct_profiles.select("_digest", "count", inline("profile"))
    departments = with_row_number(
        entries.select("department").distinct(), ["department"]
    )
    feature_index = stage(
        departments.selectExpr("department", "int(place - 1) AS slot")
    )
    if not feature_index.rows:
        return profiles.selectExpr("*", "0L AS cluster", "0D AS squared_distance")

    encoded = join_staged_table(entries, feature_index, ["department"]).groupBy(
        "_digest", "count"
    )
    encoded = encoded.agg(
        expr("sort_array(collect_list(struct(slot, share))) AS entries")
    )
    vector = sparse_vector(
        feature_index.rows, col("entries.slot"), col("entries.share")
    )
    points = checkpoint_reliably(encoded.withColumn("features", vector))
    k_means = KMeans(
        k=clusters, weightCol="count", predictionCol="cluster", maxIter=15, seed=seed
    )
    assignments = k_means.fit(points).transform(points)

    # Recompute the centroids, as k-means stops before its centres equal the exact cluster means.
    cluster_sizes = stage(
        assignments.groupBy("cluster").agg(expr("sum(count) AS members"))
    )
    shares = assignments.select("_digest", "cluster", "count", inline("entries"))
    centroids = join_staged_table(shares, cluster_sizes, ["cluster"]).groupBy(
        "cluster", "slot"
    )
    centroids = stage(centroids.agg(expr("sum(share * count / members) AS mean")))
    squared_norms = stage(
        centroids.df.groupBy("cluster").agg(expr("sum(mean * mean) AS norm"))
    )
    # Start from the centroid's squared norm and adjust for the departments present in the profile.
    distance_expr = (
        "greatest(0D, norm + sum(share * (share - 2 * mean))) AS squared_distance"
    )
    with_centroids = join_staged_table(
        join_staged_table(shares, centroids, ["cluster", "slot"]),
        squared_norms,
        ["cluster"],
    )
    distances = stage(
        with_centroids.groupBy("_digest", "cluster", "norm").agg(expr(distance_expr))
    )
    return join_staged_table(hashed_profiles, distances, ["_digest"]).select(
        *profiles.columns, expr("bigint(cluster) AS cluster"), "squared_distance"
    )
