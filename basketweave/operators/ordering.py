"""Distributed row numbering that avoids moving a whole group into one partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
)

from basketweave.staging import checkpoint_reliably, join_staged_table, stage


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], within: Sequence[str] = ()
) -> DataFrame:
    """Add ``place``, the 1-based row number by ``order_by`` within each group, and ``group_size``.

    A window function would sort each group in a single task. A range-partitioned sort spreads
    large groups across partitions instead.
    """
    sorted_df = df.orderBy(*within, *order_by)
    return number_sorted_slices(sorted_df, spark_partition_id(), within)


def number_sorted_slices(
    df: DataFrame, slice_id: Column, within: Sequence[str]
) -> DataFrame:
    """Add ``place`` and ``group_size`` to rows that are already sorted.

    Each group is split into slices ordered by ``slice_id``, and a slice's rows must be contiguous
    within one partition. Only each slice's row count is shuffled, not its rows.
    """
    row_id = monotonically_increasing_id()
    df = checkpoint_reliably(df.withColumns({"_slice": slice_id, "_serial": row_id}))
    slice_stats = df.groupBy(*within, "_slice").agg(
        expr("max(_serial) AS _last"), expr("count(*) AS _length")
    )
    # A group has at most one row per partition or file split here, so it fits in a single task.
    group_window = Window.partitionBy(*within)
    offsets = slice_stats.select(
        *within,
        "_slice",
        (F.sum("_length").over(group_window.orderBy("_slice")) - col("_last")).alias(
            "_shift"
        ),
        F.sum("_length").over(group_window).alias("group_size"),
    )
    return (
        join_staged_table(df, stage(offsets), [*within, "_slice"])
        .withColumn("place", expr("_serial + _shift"))
        .drop("_slice", "_serial", "_shift")
    )


def with_exclusive_prefix_sum(
    df: DataFrame, order_by: Sequence[Column | str], value_col: str
) -> DataFrame:
    """Add ``total_before``, the sum of ``value_col`` over preceding rows, via partition offsets."""
    df = checkpoint_reliably(
        df.orderBy(*order_by).withColumn("_slice", spark_partition_id())
    )
    partition_sums = df.groupBy("_slice").agg(F.sum(value_col).alias("_sum"))
    offsets = stage(
        partition_sums.selectExpr(
            "_slice", "sum(_sum) OVER (ORDER BY _slice) - _sum AS _shift"
        )
    )
    running_window = (
        Window.partitionBy("_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sum = col("_shift") + F.sum(value_col).over(running_window) - col(value_col)
    with_offsets = join_staged_table(df, offsets, ["_slice"])
    return with_offsets.withColumn("total_before", prefix_sum).drop("_slice", "_shift")


def top_n_per_group(
    df: DataFrame, within: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their row number as ``place``.

    Spark also applies the limit before the shuffle, so a skewed group shuffles few rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*within).orderBy(*order_by))
    ranked = df.withColumn("place", row_number).where(f"place <= {n}")
    return ranked.withColumn("place", expr("bigint(place)"))
