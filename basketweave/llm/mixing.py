"""Mix data sources to target weights by sampling fixed-size blocks of words.

1. Compute each source's target word count from its weight, capped by the maximum number of epochs.
2. Use Sainte-Lague apportionment to convert the targets to integer block counts, then to allocate
   each source's blocks across its *shards*: random subsets of about a thousand documents.
3. Treat each shard's documents, in seeded order, as a circular sequence of words. Sample its quota
   as consecutive blocks from a seeded offset, so no word repeats until all have been used.

A skewed source just gets more shards. Source and shard metadata stays in DataFrames, so there is no
limit on the number of either.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    pmod,
    struct,
    transform,
    when,
    xxhash64,
)

from basketweave.llm.apportion import allocate_sainte_lague
from basketweave.llm.frames import (
    temp_column_name,
    record,
    apply_text_transform,
    with_struct_fields,
)
from basketweave.llm.text import (
    SPANS_TYPE,
    total_span_length,
    slice_by_span,
    index_range,
    split_words_with_whitespace,
    spans_or_empty,
    words,
)
from basketweave.operators.ordering import with_row_number
from basketweave.staging import (
    StagedTable,
    checkpoint_reliably,
    join_staged_table,
    stage,
)


@dataclass(frozen=True)
class MixConfig:
    """Size and sampling settings for a data mix."""

    # Output word count as a multiple of the corpus word count.
    volume: float = 1.0
    # Maximum number of times a word can be sampled.
    max_epochs: int = 2
    block_words: int = 64
    shard_documents: int = 1024
    # If true, never split a document: include all of it only if its middle word is sampled.
    whole_documents: bool = False
    seed: int = 0

    def __post_init__(self):
        if (
            self.volume < 0
            or min(self.max_epochs, self.block_words, self.shard_documents) < 1
        ):
            raise ValueError(
                "the volume must not be negative, and counts must be at least 1"
            )


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle`` in round-robin order.

    Sources are sorted by code point, nulls last.
    """
    sources = with_row_number(
        docs.select("source").distinct(), [asc_nulls_last("source")]
    )
    weight = lit([float(weight) for weight in cycle])[(col("place") - 1) % len(cycle)]
    return sources.select("source", weight.alias("weight"))


def plan_mix(docs: DataFrame, weights: DataFrame, config: MixConfig) -> DataFrame:
    """Compute the word spans to sample from each row, given a ``weight`` per ``source``.

    Targets are proportional to weight and capped at ``max_epochs`` times the source's size. Any
    excess is redistributed by weight among the other sources, up to their own caps.

    Every row is returned with its ``size`` in words, its source's ``source_size`` and ``target``,
    its ``shard``, the sampled word spans in ``takes`` and their total length in ``taken``. These
    overwrite existing columns of the same name; other columns are preserved.

    Null sources form their own group. Sources without a positive weight are not sampled, and a
    source with several weights uses the largest. Null and empty texts have size 0, and long texts
    span multiple blocks. Duplicate rows and rows with a null id are treated as ordinary documents.
    Apportionment ties go to the source that sorts first. The result depends only on the rows and
    the seed, not on partitioning. Empty input returns no rows.
    """
    key, shard, size, position, scratch = (temp_column_name() for _ in range(5))
    # Wrap the source in an array to make the join key null-safe.
    df = docs.withColumn(key, array("source"))
    n_shards = df.groupBy(key).agg(
        ceil(count("*") / config.shard_documents).alias(scratch)
    )
    df = join_staged_table(df, stage(n_shards), [key]).withColumns(
        {
            size: F.size(words("text")),
            position: xxhash64(lit(config.seed), "doc_id", "text"),
        }
    )
    df = df.withColumn(shard, pmod(position, scratch)).drop(scratch)

    shards = df.groupBy(col(key).alias("key"), col(shard).alias("shard"))
    quotas = _compute_shard_quotas(
        stage(shards.agg(F.sum(size).alias("ring"))), weights, config
    )
    quotas = quotas.view(
        quotas.df.select("key", "shard", struct("*")).toDF(key, shard, scratch)
    )

    window = Window.partitionBy(key, shard).orderBy(position, "doc_id", size)
    offset = F.sum(size).over(window.rowsBetween(Window.unboundedPreceding, 0)) - col(
        size
    )
    with_quotas = join_staged_table(
        df.withColumn(position, offset), quotas, [key, shard]
    )
    quota = col(scratch)
    plan_fields = record(
        size=col(size).cast("long"),
        source_size=quota["source_size"],
        target=quota["target"],
        shard=col(shard),
        takes=_samples_per_epoch(col(position), col(size), quota, config),
    )
    planned = with_struct_fields(with_quotas, plan_fields).drop(
        key, shard, size, position, scratch
    )
    return planned.withColumn("taken", total_span_length("takes"))


def mix(docs: DataFrame, weights: DataFrame, config: MixConfig) -> DataFrame:
    """Return one row per span sampled by :func:`plan_mix`, with the same columns as ``docs``.

    A repeated document keeps its id, and a partial sample contains only the sampled words.
    """
    excerpt = concat_ws(
        "", slice_by_span(split_words_with_whitespace("text"), col("take"))
    )
    text = when(expr("take.stop - take.start = size"), col("text")).otherwise(excerpt)

    def extract_samples(df: DataFrame) -> DataFrame:
        samples = plan_mix(df, weights, config).withColumn("take", explode("takes"))
        return samples.withColumn("text", text)

    return apply_text_transform(docs, ["doc_id", "source"], extract_samples)


def _compute_shard_quotas(
    shards: StagedTable, weights: DataFrame, config: MixConfig
) -> StagedTable:
    """Return each shard's quota of ``blocks`` with its source's ``source_size`` and ``target``."""
    # Use decimals so that sums do not depend on aggregation order.
    weight = F.max(col("weight").cast("decimal(28,14)")).alias("weight")
    max_weights = (
        weights.where("weight > 0").groupBy(array("source").alias("key")).agg(weight)
    )
    sizes = shards.df.groupBy("key").agg(F.sum("ring").alias("source_size"))
    sources = stage(
        sizes.join(max_weights, "key", "left"),
        words="coalesce(sum(source_size), 0)",
        usable="coalesce(sum(if(weight > 0, source_size, 0)), 0)",
    )
    max_words = config.max_epochs * sources.metrics["usable"]
    total_words = min(config.volume * sources.metrics["words"], max_words)
    targets = _compute_source_targets(sources, total_words, config.max_epochs)

    n_blocks = round(total_words / config.block_words)
    parties = (
        "0 AS contest",
        "key AS party",
        "target AS votes",
        f"{n_blocks}L AS house",
    )
    by_source = stage(
        allocate_sainte_lague(checkpoint_reliably(targets.df.selectExpr(*parties)))
    )
    budgets = by_source.select(expr("party AS contest"), expr("seats AS house"))
    parties = shards.df.selectExpr("key AS contest", "shard AS party", "ring AS votes")
    by_shard = allocate_sainte_lague(
        join_staged_table(parties, budgets, ["contest"])
    ).toDF("key", "shard", "blocks")
    quotas = shards.df.join(by_shard, ["key", "shard"], "left").fillna(0, ["blocks"])
    return stage(join_staged_table(quotas, targets, ["key"]))


def _compute_source_targets(
    sources: StagedTable, n_words: float, max_epochs: int
) -> StagedTable:
    """Compute each source's ``target`` word count by water-filling.

    Increase the rate (words per unit of weight) until no more sources reach their cap.
    """
    limit = (col("source_size") * max_epochs).cast("double")
    weight = coalesce(col("weight").cast("double"), lit(0.0))
    rate = 0.0
    while True:
        is_capped = limit <= weight * rate
        capped_size, uncapped_weight = sources.df.agg(
            F.sum(when(is_capped, col("source_size"))),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        next_rate = (
            (n_words - max_epochs * (capped_size or 0)) / float(uncapped_weight)
            if uncapped_weight
            else 0
        )
        if next_rate <= rate:
            target = least(limit, weight * rate).alias("target")
            return sources.select("key", "source_size", target)
        rate = next_rate


def _samples_per_epoch(
    offset: Column, size: Column, quota: Column, config: MixConfig
) -> Column:
    """Return the spans sampled per epoch from the document at word ``offset`` in its shard."""
    shard_size = quota["ring"]
    block_size = config.block_words
    shard_hash = xxhash64(lit(config.seed), quota["key"], quota["shard"])
    first_word = (
        pmod(shard_hash, greatest(ceil(shard_size / block_size), lit(1))) * block_size
    )
    length = least(quota["blocks"] * block_size, shard_size * config.max_epochs)

    def sample_span(epoch: Column) -> Column:
        start = first_word - offset - epoch * shard_size
        if config.whole_documents:
            midpoint = floor(size / 2)
            is_sampled = (start <= midpoint) & (midpoint < start + length)
            return when(is_sampled, record(start=lit(0), stop=size))
        start, stop = greatest(start, lit(0)), least(start + length, size)
        return when(start < stop, record(start=start, stop=stop))

    spans = transform(index_range(lit(0), lit(config.max_epochs + 1)), sample_span)
    return spans_or_empty(when(size > 0, array_compact(spans).cast(SPANS_TYPE)))
