from collections import Counter

from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import expr, spark_partition_id

from basketweave import limits
from basketweave.grouping import repartition_and_aggregate
from basketweave.jobs.pair_supports import PairSupportTable
from basketweave.sources.durable import KeyedTable
from basketweave.sources.tables import create_literal_df
from basketweave.staging import stage
from tests.helpers import get_physical_plan, collect_sorted_rows


def test_only_skewed_leading_key_is_split_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(limits, "HUB_BLOCK_EDGES", 10)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [("hot", n % 40) for n in range(100)] + [("cold", n % 7) for n in range(10)]
    df = create_literal_df(session, rows, "a STRING, b INT")
    totals_df = repartition_and_aggregate(df, ["a", "b"], expr("count(*) AS n"))
    actual = collect_sorted_rows(totals_df.withColumn("task", spark_partition_id()))
    assert {(a, b): n for a, b, n, _ in actual} == Counter(rows)
    partition_counts = Counter(
        key for key, _ in {(a, partition_id) for a, _, _, partition_id in actual}
    )
    assert partition_counts["cold"] == 1 < partition_counts["hot"]


def test_initial_pair_load_shuffles_once(spark, tmp_path, monkeypatch):
    plans = []
    original_parquet = DataFrameWriter.parquet

    def record_plan_and_write(writer, path):
        plans.append(get_physical_plan(writer._df))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    table = PairSupportTable(spark, str(tmp_path))
    visits_df = create_literal_df(
        spark, ["1a", "1b", "2a", "2b"], "user_id STRING, business_id STRING"
    )
    table.load(visits_df)
    assert collect_sorted_rows(table.stored.read()) == [("a", "b", 2)]
    assert plans[-1].count("Exchange") == 1


def test_add_counts_increments_latest_row_even_after_deletion(
    spark, tmp_path, either_limits
):
    schema = "a STRING, b STRING, n BIGINT"
    table, expected = KeyedTable(spark, str(tmp_path), schema, ["a", "b"]), Counter()
    batches = [{"xa": 2, "xb": 5, "ya": 1}, {"xa": -2, "xb": 1}, {"xa": 3, "xb": 1}]
    for version, batch in enumerate(batches):
        counts_df = create_literal_df(
            spark, [(*key, n) for key, n in batch.items()], schema
        )
        table.add_counts(version, stage(counts_df))
        expected += batch
        assert collect_sorted_rows(table.read()) == sorted(
            (*key, n) for key, n in expected.items()
        )
