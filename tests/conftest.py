import os

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from basketweave import limits
from tests.helpers import assert_scalable_plan


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.checkpoint.dir", str(spark_dir / "checkpoints"))
        .config("spark.sql.warehouse.dir", str(spark_dir / "warehouse"))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Use a zone with DST to verify that results do not depend on the session time zone.
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    """Return the path to the medium-sized shared dataset."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def large_data_dir():
    """Return the path to the largest dataset, for tests that need many held-out rows."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="module")
def scalable_steps(spark):
    """Assert that every DataFrame checkpointed or written to Parquet has a scalable plan."""
    dataframe_cls = type(spark.range(1))
    original_checkpoint = dataframe_cls.checkpoint
    original_parquet = DataFrameWriter.parquet

    def write_with_plan_check(writer, *args, **kwargs):
        assert_scalable_plan(writer._df)
        original_parquet(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            dataframe_cls,
            "checkpoint",
            lambda df: original_checkpoint(assert_scalable_plan(df)),
        )
        patch.setattr(DataFrameWriter, "parquet", write_with_plan_check)
        yield


@pytest.fixture
def tight_limits(monkeypatch):
    """Lower limits so small inputs exercise the wide-basket, large-table and deep-search paths."""
    monkeypatch.setattr(limits, "WIDE_BASKET_ITEMS", 4)
    monkeypatch.setattr(limits, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(limits, "TILE_SIDE", 3)
    monkeypatch.setattr(limits, "FIRST_PAIR_BLOCK", 1)
    monkeypatch.setattr(limits, "HUB_BLOCK_EDGES", 2)
    monkeypatch.setattr(limits, "FINISH_TAIL_ITEMS", 2)


@pytest.fixture(params=["usual limits", "tight limits"])
def either_limits(request):
    """Run a test with both default and tight limits; the results must be the same."""
    if request.param == "tight limits":
        request.getfixturevalue("tight_limits")
