from types import SimpleNamespace

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col

from basketweave import limits
from basketweave.staging import join_staged_table, get_shared_dir, shuffle_join, stage
from tests.helpers import get_physical_plan


def test_stage_records_row_count_size_and_metrics(spark):
    df = spark.range(100).selectExpr(
        "id", "map(id, struct(repeat('x', 1000) AS text)) AS deep"
    )
    staged = stage(df, largest="max(id)")
    assert (staged.rows, staged.df.count(), staged.metrics) == (
        100,
        100,
        {"largest": 99},
    )
    assert 100_000 < staged.size < 120_000


def test_mllib_models_work_after_staging(spark):
    staged = stage(spark.range(10).selectExpr("int(id > 4) AS label"))
    train_df = staged.df.select(
        "label", array_to_vector(array("label")).alias("features")
    )
    model = LogisticRegression(maxIter=2).fit(train_df)
    assert model.transform(train_df).where("prediction = label").count() == 10


def test_staged_table_is_broadcast_only_within_size_threshold(spark, monkeypatch):
    staged = stage(spark.range(1000))
    assert "BroadcastHashJoin" in get_physical_plan(
        join_staged_table(spark.range(10), staged, ["id"])
    )
    monkeypatch.setattr(limits, "BROADCAST_BYTES", staged.size - 1)
    assert "Broadcast" not in get_physical_plan(
        join_staged_table(spark.range(10), staged, ["id"])
    )


def test_skew_join_applies_between_aggregations_on_join_key(spark):
    session = spark.newSession()
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_df = session.range(0, 100_000, 1, 8).selectExpr(
        "if(id % 10 = 0, id, 0) AS key", "id"
    )
    joined_df = shuffle_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    totals_df = joined_df.groupBy("key").agg(F.max(col("id") + col("count")))
    assert len(totals_df.collect()) == 10_000
    assert "skew=true" in get_physical_plan(totals_df)


def test_shared_dir_is_under_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in get_shared_dir(spark)


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
