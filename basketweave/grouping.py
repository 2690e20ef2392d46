"""Aggregation over high-cardinality composite keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from basketweave import limits
from basketweave.staging import join_staged_table, stage, estimate_in_memory_task_count


def repartition_and_aggregate(
    df: DataFrame, key_cols: Sequence[str], *aggs: Column
) -> DataFrame:
    """Compute ``df.groupBy(*key_cols).agg(*aggs)`` in partitions sized for writing directly.

    With mostly unique keys, map-side aggregation saves little and causes spills. Rows are instead
    shuffled by their key *prefix* (all key columns but the last), so that shuffle and output data
    form runs that compress well. Rows with a skewed prefix are pre-aggregated and shuffled by the
    full key. ``df`` is scanned up to three times.
    """
    prefix = list(key_cols[:-1] or key_cols)
    counts = stage(
        df.groupBy(*prefix).agg(expr("count(*) AS _members")),
        ordinary=f"coalesce(sum(if(_members > {limits.HUB_BLOCK_EDGES}, 0, _members)), 0)",
        hot=f"count_if(_members > {limits.HUB_BLOCK_EDGES})",
    )
    num_tasks = estimate_in_memory_task_count(
        df.sparkSession, counts.metrics["ordinary"]
    )

    def aggregate(subset_df: DataFrame) -> DataFrame:
        return subset_df.groupBy(*key_cols).agg(*aggs)

    if not counts.metrics["hot"]:
        return aggregate(df.repartition(num_tasks, *prefix))
    hot_keys = stage(
        counts.df.where(col("_members") > limits.HUB_BLOCK_EDGES).select(*prefix)
    )
    regular = join_staged_table(df, hot_keys, prefix, "left_anti").repartition(
        num_tasks, *prefix
    )
    return aggregate(regular).union(
        aggregate(join_staged_table(df, hot_keys, prefix, "left_semi"))
    )
