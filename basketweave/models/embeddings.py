"""Item embeddings that give similar vectors to items frequently bought together."""

from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, zip_with

from basketweave.operators.affinity import symmetrize_pairs
from basketweave.operators.baskets import Baskets
from basketweave.operators.ordering import with_row_number
from basketweave.operators.pairs import count_pairs, canonicalize_pairs
from basketweave.operators.supports import AggregationSpec, frequent_items
from basketweave.staging import StagedTable, join_staged_table, stage

# Thresholds for training pairs: minimum support, and standard deviations above expected support.
_MIN_PAIR_SUPPORT = 3
_MIN_DEVIATIONS = 2

# Target number of matrix entries per ALS block.
_ENTRIES_PER_BLOCK = 200_000


def train_item_embeddings(
    baskets: Baskets, min_support: int, dimensions: int, seed: int = 0
) -> DataFrame:
    """Return each ``item`` meeting ``min_support`` with its ``support`` and unit ``embedding``.

    Uses alternating least squares (ALS) to factorise a matrix of how much more often two items
    co-occur than expected by chance. Training cost scales with the number of pairs, not baskets.
    """
    pair_support = min(_MIN_PAIR_SUPPORT, min_support)
    threshold = expr(f"if(support >= {min_support}, {pair_support}, {min_support})")
    frequent = frequent_items(baskets, threshold)
    if not frequent.rows:
        return frequent.df.selectExpr("item", "support", "array(0D) AS embedding")

    indexed_items = with_row_number(frequent.df.select("item", "support"), ["item"])
    items = frequent.view(
        indexed_items.selectExpr("item", "support", "int(place) AS id")
    )
    pairs = symmetrize_pairs(
        canonicalize_pairs(count_pairs(baskets, frequent, AggregationSpec()))
    )
    factors = _factorise_matrix(
        _build_affinity_matrix(pairs, items, baskets.count), dimensions, seed
    )
    vectors = join_staged_table(_centre_vectors(factors, dimensions), items, ["id"])
    return vectors.select("item", "support", "embedding")


def _build_affinity_matrix(
    pairs: DataFrame, items: StagedTable, basket_count: int
) -> StagedTable:
    """Build the sparse affinity matrix as rows of ``id``, ``other_id`` and ``strength``."""
    product = "double(item_support) * other_support"
    expected = f"({product} / {basket_count})"
    excess = f"(support - {expected})"
    significant_pairs = pairs.where(
        f"{excess} > {_MIN_DEVIATIONS} * sqrt({expected})"
    ).selectExpr("item", "other", f"{excess} / sqrt({product}) AS strength")
    other_items = items.select(expr("item AS other"), expr("id AS other_id"))
    entries = join_staged_table(
        join_staged_table(significant_pairs, items, ["item"]), other_items, ["other"]
    )
    # Each item has maximum affinity with itself, so items with no pairs also get a vector.
    diagonal = items.df.selectExpr("id", "id AS other_id", "1D AS strength")
    return stage(diagonal.union(entries.select(*diagonal.columns)))


def _factorise_matrix(matrix: StagedTable, dimensions: int, seed: int) -> DataFrame:
    num_blocks = -(-matrix.rows // _ENTRIES_PER_BLOCK)
    model = ALS(
        rank=dimensions,
        maxIter=4,
        regParam=0.01,
        implicitPrefs=True,
        alpha=40.0,
        userCol="id",
        itemCol="other_id",
        ratingCol="strength",
        numUserBlocks=num_blocks,
        numItemBlocks=num_blocks,
        seed=seed,
    ).fit(matrix.df)
    return model.userFactors.selectExpr(
        "id", "cast(features AS ARRAY<DOUBLE>) AS embedding"
    )


def _centre_vectors(vectors: DataFrame, dimensions: int) -> DataFrame:
    """Mean-centre and normalise vectors, as their common component would inflate all similarities.

    Subtracts slightly less than the mean, so even a single input vector does not become zero.
    """
    mean_exprs = ", ".join(
        f"sum(embedding[{axis}]) / (count(*) + 1)" for axis in range(dimensions)
    )
    unit_vectors = stage(
        _normalise_vectors(vectors, col("embedding")), shared=f"array({mean_exprs})"
    )
    centred = zip_with(
        "embedding", lit(unit_vectors.metrics["shared"]), lambda x, mean: x - mean
    )
    return _normalise_vectors(unit_vectors.df, centred)


def _normalise_vectors(vectors: DataFrame, vector: Column) -> DataFrame:
    return (
        vectors.select("id", vector.alias("vector"))
        .withColumn(
            "length", expr("sqrt(aggregate(vector, 0D, (total, x) -> total + x * x))")
        )
        .selectExpr("id", "transform(vector, x -> x / length) AS embedding")
    )
