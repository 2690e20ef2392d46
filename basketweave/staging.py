"""Stage intermediate results in shared storage and choose join strategies by measured size.

Mining is iterative and reads its intermediate results several times. They are stored under
``spark.checkpoint.dir``, so they survive executor loss. Size metrics are collected while a staged
table is written, which needs no extra pass and tells later joins whether it can be broadcast.
"""

from __future__ import annotations

import atexit
import json
import math
import shutil
import tempfile
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, xxhash64
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    MapType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
)

from basketweave import limits

_MIN_ROWS_PER_TASK = 50_000
_MAX_ROWS_PER_TASK = 20_000_000
_MAX_IN_MEMORY_ROWS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class StagedTable:
    """A materialised table with row and partition counts, in-memory bytes and requested metrics."""

    df: DataFrame
    rows: int
    partitions: int
    size: int
    metrics: Mapping[str, Any]
    always_shuffled: bool = False

    @property
    def small(self) -> bool:
        """Whether the table may be broadcast."""
        return not self.always_shuffled and self.size <= limits.BROADCAST_BYTES

    def shuffled(self) -> StagedTable:
        """Return a copy with broadcasting disabled, for joins whose other side is no larger."""
        return replace(self, always_shuffled=True)

    def view(self, derived_df: DataFrame) -> StagedTable:
        """Wrap a derived DataFrame, reusing this table's statistics as upper bounds.

        ``derived_df`` must be no larger than this table.
        """
        return replace(self, df=derived_df)

    def select(self, *columns: Column | str) -> StagedTable:
        return self.view(self.df.select(*columns))

    def where(self, condition: Column | str) -> StagedTable:
        return self.view(self.df.where(condition))


def checkpoint_reliably(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a reliable checkpoint."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame, **metrics: str) -> StagedTable:
    """Checkpoint ``df`` and collect its size statistics.

    ``metrics`` are additional SQL aggregates, whose results are returned as parsed JSON values.
    """
    row_size_sql = " + ".join(
        _build_size_estimate_sql(f"`{field.name}`", field.dataType)
        for field in df.schema
    )
    aggregates = {
        "_rows": "count(*)",
        "_size": f"coalesce(sum({row_size_sql}), 0)",
        "_last_partition": "max(spark_partition_id())",
        **metrics,
    }
    metric_columns = (F.expr(f"{sql} AS {name}") for name, sql in aggregates.items())
    observed_df = df.observe("stage", *metric_columns)
    checkpointed_df = checkpoint_reliably(observed_df)

    # An ``Observation`` would deliver the same row, but through a listener event that can be
    # dropped, and it leaves the session unserialisable, which breaks the caller's MLlib models.
    stats = json.loads(
        observed_df._jdf.queryExecution().observedMetrics().apply("stage").json()
    )
    num_partitions = (stats.pop("_last_partition") or 0) + 1
    return StagedTable(
        checkpointed_df, stats.pop("_rows"), num_partitions, stats.pop("_size"), stats
    )


def written(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as Parquet in the shared directory. Use for state between iterations.

    A checkpoint inherits the optimiser's size estimate, which each self-join squares until planning
    stalls. Reading back from Parquet resets the estimate to the actual size.
    """
    path = make_scratch_path(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_staged_table(
    df: DataFrame, table: StagedTable, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a staged table, using a broadcast join if eligible or else a shuffle join."""
    if table.small:
        return df.join(broadcast(table.df), list(on), how)
    return shuffle_join(df, table.df, on, how)


def shuffle_join(
    left_df: DataFrame, right_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Sort-merge join two DataFrames so that AQE can always split skewed partitions.

    Spark skips skew join optimisation when an adjacent aggregation shares the join's partitioning.
    Adding a hash column to the join keys gives this join a distinct partitioning.
    """
    key_hash = xxhash64(*on)
    left_df = left_df.withColumn("_route", key_hash)
    right_df = right_df.withColumn("_route", key_hash)
    return left_df.join(right_df.hint("merge"), [*on, "_route"], how).drop("_route")


def estimate_task_count(spark: SparkSession, num_output_rows: float) -> int:
    """Estimate the task count for a step that expands its input to about ``num_output_rows`` rows.

    Spark sizes tasks by their input, which does not account for row explosion.
    """
    num_cores = spark.sparkContext.defaultParallelism
    effective_parallelism = min(
        num_cores, math.ceil(num_output_rows / _MIN_ROWS_PER_TASK)
    )
    return max(
        1, effective_parallelism, math.ceil(num_output_rows / _MAX_ROWS_PER_TASK)
    )


def estimate_in_memory_task_count(spark: SparkSession, num_rows: float) -> int:
    """Estimate the task count for a step that holds its rows in memory, such as counting rare keys.

    Same as :func:`estimate_task_count`, but with a lower cap on rows per task.
    """
    return max(
        estimate_task_count(spark, num_rows),
        math.ceil(num_rows / _MAX_IN_MEMORY_ROWS_PER_TASK),
    )


def repartition_for_output(table: StagedTable, num_output_rows: float) -> DataFrame:
    """Repartition the table if it has fewer partitions than :func:`estimate_task_count` returns."""
    num_tasks = estimate_task_count(table.df.sparkSession, num_output_rows)
    return table.df.repartition(num_tasks) if num_tasks > table.partitions else table.df


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def get_shared_dir(spark: SparkSession) -> str:
    """Return this application's subdirectory of ``spark.checkpoint.dir``, creating it if needed.

    The setting is optional only in local mode, which falls back to a temporary directory that is
    deleted on exit.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="basketweave-")
            atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def _build_size_estimate_sql(expr: str, data_type: DataType) -> str:
    """Build a SQL expression estimating an upper bound on a value's byte size in a Spark row."""
    match data_type:
        case StringType() | BinaryType():
            size_sql = f"octet_length({expr})"
        case ArrayType(elementType=StringType()):
            size_sql = f"16L * size({expr}) + octet_length(concat_ws('', {expr}))"
        case ArrayType(elementType=NumericType() | DateType() | TimestampNTZType()):
            size_sql = f"16L * size({expr})"
        case ArrayType(elementType=element_type):
            size_sql = f"aggregate({expr}, 0L, (total, part) -> total + {_build_size_estimate_sql('part', element_type)})"
        case MapType(keyType=key_type, valueType=value_type):
            keys_size_sql = _build_size_estimate_sql(
                f"map_keys({expr})", ArrayType(key_type)
            )
            size_sql = f"{keys_size_sql} + {_build_size_estimate_sql(f'map_values({expr})', ArrayType(value_type))}"
        case StructType(fields=fields):
            size_sql = " + ".join(
                _build_size_estimate_sql(f"{expr}.`{f.name}`", f.dataType)
                for f in fields
            )
        case _:
            return "16L"
    return f"(24L + coalesce({size_sql}, 0))"
