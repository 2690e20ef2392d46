"""Two-pass mining with the Savasere, Omiecinski and Navathe (SON) algorithm.

Baskets are split into chunks, and each chunk is mined at a proportionally scaled threshold. An
itemset that is infrequent in every chunk is infrequent overall, so the union of the local results
contains every frequent itemset. A second counting pass removes the false positives.

Chunks are defined by a column, not by Spark partitions. The candidates are therefore reproducible,
and every chunk is mined by the whole cluster. More chunks add no parallelism, only false positives.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, conv, explode, expr, lit, md5, substring

from basketweave.functions.arithmetic import ceil_div, to_exact_decimal
from basketweave.operators.baskets import Baskets
from basketweave.operators.containment import count_supports
from basketweave.operators.mining import mine
from basketweave.operators.supports import group_sizes
from basketweave.staging import StagedTable, checkpoint_reliably, stage


def chunked(baskets: Baskets, chunks: int, key_text: Column | str) -> Baskets:
    """Add the key column ``chunk_id``: a key's first 8 MD5 hex digits, modulo ``chunks``."""
    if chunks < 1:
        raise ValueError(f"chunks must be 1 or more, not {chunks}")
    return baskets.labelled("chunk_id", _digest(key_text) % chunks)


def local_thresholds(baskets: Baskets, min_support: int) -> StagedTable:
    """Return the number of ``baskets`` and scaled ``min_support`` per non-empty ``chunk_id``."""
    chunk_sizes = stage(
        group_sizes(baskets, ["chunk_id"]), total="coalesce(sum(baskets), 0)"
    )
    return chunk_sizes.select(
        "*", _scale_threshold(min_support, chunk_sizes.metrics["total"])
    )


def local_candidates(baskets: Baskets, thresholds: StagedTable) -> DataFrame:
    """Run the first pass to find the itemsets that are frequent in at least one chunk.

    Returns ``items``, the number of ``chunks`` in which the itemset is frequent, and its total
    ``local_support`` across those chunks.
    """
    return (
        mine(baskets, thresholds, by=["chunk_id"])
        .groupBy("items")
        .agg(expr("count(*) AS chunks"), expr("sum(support) AS local_support"))
    )


def two_pass(baskets: Baskets, min_support: int) -> DataFrame:
    """Run both SON passes.

    Returns each candidate's ``items``, ``chunks``, ``support`` and ``frequent`` flag. ``baskets``
    must have a ``chunk_id`` key column, added by :func:`chunked` or supplied by the caller.
    """
    thresholds = local_thresholds(baskets, min_support)
    # An itemset that is frequent in every chunk already has its exact support.
    needs_recount = f"chunks < {thresholds.rows}"
    candidates = stage(
        local_candidates(baskets, thresholds), to_recount=f"count_if({needs_recount})"
    )
    supports = candidates.df.where(f"NOT {needs_recount}")
    supports = supports.withColumnRenamed("local_support", "support")
    if candidates.metrics["to_recount"]:
        recount_candidates = candidates.df.where(needs_recount).select(
            "items", "chunks"
        )
        supports = supports.unionByName(
            checkpoint_reliably(count_supports(baskets, recount_candidates))
        )
    return supports.withColumn("frequent", col("support") >= min_support)


def sweep_chunk_counts(
    baskets: Baskets,
    min_support: int,
    key_text: Column | str,
    chunk_counts: Sequence[int],
) -> DataFrame:
    """Count ``candidates`` and ``false_positives`` per number of ``chunks``, always including 1.

    All chunk counts are mined in one run. No second pass is needed, because the single-chunk result
    is exactly the frequent itemsets.
    """
    all_chunk_counts = sorted({1, *chunk_counts})
    chunked_baskets = baskets.labelled(
        "chunks", explode(lit(all_chunk_counts).cast("array<bigint>"))
    )
    chunked_baskets = chunked_baskets.labelled(
        "chunk_id", _digest(key_text) % col("chunks")
    )
    by = ["chunks", "chunk_id"]
    thresholds = group_sizes(chunked_baskets, by).select(
        "*", _scale_threshold(min_support, baskets.count)
    )
    grouped_candidates = mine(chunked_baskets, thresholds, by=by).groupBy("chunks")
    totals = stage(
        grouped_candidates.agg(expr("count(DISTINCT items) AS candidates")),
        frequent="coalesce(max(if(chunks = 1, candidates, 0)), 0)",
    )
    return totals.df.withColumn(
        "false_positives", col("candidates") - totals.metrics["frequent"]
    )


def _digest(key_text: Column | str) -> Column:
    return conv(substring(md5(key_text), 1, 8), 16, 10).cast("long")


def _scale_threshold(min_support: int, total_baskets: int) -> Column:
    """Scale the threshold by a chunk's fraction of all ``baskets``, rounding up."""
    return ceil_div(
        to_exact_decimal("baskets") * max(min_support, 1), max(total_baskets, 1)
    ).alias("min_support")
