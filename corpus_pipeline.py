"""Build a deduplicated, mixed and tokenised training corpus from raw documents.

Every stage takes a SparkSession, the previous stage's output and the input table directory. All
stages except the last preserve their input columns, regardless of name, and all accept an empty
DataFrame. Texts are always processed in full.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from basketweave.llm import bpe
from basketweave.llm.batches import encode_utf8
from basketweave.llm.frames import checkpoint_phase
from basketweave.llm.line_dedup import drop_repeated_lines
from basketweave.llm.mixing import assign_cyclic_weights, mix
from basketweave.llm.quality import assess_quality
from basketweave.llm.queries import (
    BIT_RADIUS,
    MIX,
    SHINGLE_WORDS,
    SOURCE_WEIGHTS,
    load_vocabulary,
)
from basketweave.llm.simhash import drop_near_duplicates
from basketweave.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or the thresholds certified on the ``labels`` table.

    Null and empty texts are dropped. Duplicate rows get the same result, and rows with null ids
    are evaluated too.
    """
    return assess_quality(
        docs, read_table(spark, sf_dir, "labels"), stratum="lang"
    ).kept()


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate three-line windows, keeping the first, and drop documents left blank.

    ``n_chars`` is recomputed. Null texts, empty texts and texts with a null id are unchanged;
    duplicate rows have the same lines removed.
    """
    return drop_repeated_lines(docs, window=3).withColumn(
        "n_chars", length("text").cast("long")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each cluster of near duplicates.

    Null and empty texts form one cluster. Rows with a null id are deduplicated by exact text only.
    """
    return drop_near_duplicates(docs, SHINGLE_WORDS, BIT_RADIUS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each whole document up to twice, preserving its id, to meet per-source targets.

    Null is treated as its own source, texts without words are dropped, and duplicate rows are
    sampled separately.
    """
    return mix(
        docs,
        assign_cyclic_weights(docs, SOURCE_WEIGHTS),
        replace(MIX, whole_documents=True),
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and a ``round_trip`` decoding check.

    Null and empty texts have no tokens. Output columns overwrite input columns of the same name.
    """
    tokens_df = bpe.round_trip(docs, load_vocabulary())
    return tokens_df.withColumn(
        "round_trip", col("decoded") == encode_utf8("text")
    ).drop("text", "decoded")


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("bpe_tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, checkpointing each as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, apply_stage in STAGES:
        docs = checkpoint_phase(apply_stage(spark, docs, sf_dir))
    return docs
