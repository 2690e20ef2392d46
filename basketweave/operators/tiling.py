"""Tiled (salted) joins for cases where the output can be far larger than the input.

Adaptive query execution handles skewed input, but cannot detect keys with skewed output.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, pmod, xxhash64

from basketweave import limits
from basketweave.staging import (
    StagedTable,
    checkpoint_reliably,
    join_staged_table,
    shuffle_join,
    stage,
)


def skew_join(df: DataFrame, table: StagedTable, on: Sequence[str]) -> DataFrame:
    """Inner join ``df`` to a staged table on keys that may be skewed on both sides.

    Unless the table is broadcast, its rows for each hot key are salted into blocks. Matching rows
    of ``df`` are replicated to every block, so each block has its own join key.
    """
    if table.small:
        return join_staged_table(df, table, on)
    hot_keys = _find_large_groups(table.df, on)
    row_salt = pmod(xxhash64(*table.df.columns), coalesce("_blocks", lit(1)))
    all_salts = expr("explode(sequence(0, coalesce(_blocks, 1) - 1))")
    left, right = (
        join_staged_table(side, hot_keys, on, "left")
        .withColumn("_block", salt)
        .drop("_blocks")
        for side, salt in ((df, all_salts), (table.df, row_salt))
    )
    return shuffle_join(left, right, [*on, "_block"]).drop("_block")


def generate_member_pairs(
    df: DataFrame, group_cols: Sequence[str], member_col: str
) -> DataFrame:
    """Generate the pairs ``first < second`` of distinct ``member_col`` values within each group.

    Callers should prune the members first. Groups that are still large are split into blocks. Each
    combination of two blocks has its own join key, which distributes the pairs across the cluster.
    """
    members = checkpoint_reliably(
        df.select(*group_cols, col(member_col).alias("_member"))
    )
    tiles = join_staged_table(
        members, _find_large_groups(members, group_cols), group_cols, "left"
    ).select(
        *group_cols,
        "_member",
        expr("pmod(xxhash64(_member), coalesce(_blocks, 1)) AS _own"),
        expr("explode(sequence(0, coalesce(_blocks, 1) - 1)) AS _other"),
    )
    left = tiles.withColumnsRenamed(
        {"_member": "first", "_own": "_row", "_other": "_column"}
    )
    right = tiles.withColumnsRenamed(
        {"_member": "second", "_own": "_column", "_other": "_row"}
    )
    pairs = shuffle_join(left, right, [*group_cols, "_row", "_column"])
    return pairs.where("first < second").select(*group_cols, "first", "second")


def _find_large_groups(df: DataFrame, group_cols: Sequence[str]) -> StagedTable:
    block_counts = df.groupBy(*group_cols).agg(
        expr(f"ceil(count(*) / {limits.TILE_SIDE}) AS _blocks")
    )
    return stage(block_counts.where("_blocks > 1"))
