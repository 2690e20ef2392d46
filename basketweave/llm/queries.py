"""Queries that run each operator on a full table with production settings and compact output.

Each query takes a Spark session and the directory of the Parquet tables. The ``_SQL`` constants are
the DuckDB equivalents, where plain SQL can express them, and the tests compare the two.
"""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    expr,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from basketweave.llm import bpe, language
from basketweave.llm.chat_layouts import normalize_turns
from basketweave.llm.chat_template import ChatTemplate, format_turns
from basketweave.llm.digests import digest_parts
from basketweave.llm.line_dedup import dedup_lines
from basketweave.llm.mixing import MixConfig, assign_cyclic_weights, plan_mix
from basketweave.llm.quality import assess_quality
from basketweave.llm.search import quantize, search_top_k
from basketweave.llm.simhash import find_near_duplicates
from basketweave.llm.substring_dedup import dedup_passages
from basketweave.llm.suffix_dedup import dedup_bytes
from basketweave.llm.text import total_span_length, words
from basketweave.sources.tables import read_table

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
SHINGLE_WORDS, BIT_RADIUS = 3, 2
SOURCE_WEIGHTS = (3, 1, 2)
MIX = MixConfig(volume=1.5, max_epochs=2)


def load_vocabulary(tokenizer_dir: str | None = None) -> dict[bytes, int]:
    """Load the multilingual BPE ranks from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    return bpe.read_ranks(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / VOCABULARY_FILE
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbours of every hundredth embedding by quantised inner product."""
    vectors = quantize(read_table(spark, data_dir, "embeddings"), scale=1024)
    return search_top_k(vectors.where("vec_id % 100 = 0"), vectors, k=10)


NEAREST_VECTORS_SQL = """
WITH vectors AS (
  SELECT vec_id, [floor(1024 * x::DOUBLE)::BIGINT FOR x IN embedding] AS levels FROM embeddings
  WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
  SELECT q.vec_id AS query_id, c.vec_id,
         coalesce(list_sum([p[1] * p[2] FOR p IN list_zip(q.levels, c.levels)]), 0)::BIGINT AS score
  FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id WHERE q.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER best_first)::INT AS rank, vec_id, score FROM scored
WINDOW best_first AS (PARTITION BY query_id ORDER BY score DESC, vec_id) QUALIFY rank <= 10
"""


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return bpe.round_trip(docs, load_vocabulary(), packed=True).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id among its near duplicates."""
    clusters = find_near_duplicates(
        read_table(spark, data_dir, "documents"), SHINGLE_WORDS, BIT_RADIUS
    )
    return clusters.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove three-line windows that occur earlier in the corpus from each document's text."""
    deduped = dedup_lines(read_table(spark, data_dir, "documents"), window=3)
    return deduped.select("doc_id", "n_lines", "n_removed", "text")


DEDUPLICATED_LINES_SQL = r"""
WITH lines AS (
  SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
  FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents WHERE text != '')
), windows AS (
  SELECT doc_id, number AS start, lead(number, 2) OVER w AS last,
         [bare, lead(bare) OVER w, lead(bare, 2) OVER w] AS content
  FROM (SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS bare FROM lines)
  WHERE bare != '' WINDOW w AS (PARTITION BY doc_id ORDER BY number) QUALIFY last IS NOT NULL
), later AS (
  FROM windows QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, start) > 1
), removed AS (
  SELECT DISTINCT doc_id, unnest(generate_series(start, last)) AS number, true AS gone FROM later
)
SELECT doc_id, count(line) AS n_lines, count(gone) AS n_removed,
       coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (gone IS NULL),
                left(d.text, 0)) AS text
FROM documents d LEFT JOIN lines USING (doc_id) LEFT JOIN removed USING (doc_id, number)
GROUP BY doc_id, d.text
"""


def repeated_byte_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate repeated substrings of at least 200 bytes.

    Return each document's removal counts and a digest of its remaining bytes.
    """
    return dedup_bytes(read_table(spark, data_dir, "documents"), min_length=200).select(
        "doc_id",
        "n_bytes",
        total_span_length("removed").alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and whether it passes the rules certified for its language."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return assess_quality(docs, labels, stratum="lang").verdicts.select(
        "doc_id",
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        *("base_failed", "kept", array_join("failed_rules", ",").alias("failed_rules")),
    )


def chat_digests(records: DataFrame, part: str | None = None) -> DataFrame:
    """Format each ``conv_id``'s JSON ``record``, then hash the re-parsed turns and training text.

    ``part`` names the column that orders a conversation's records if it has several. The column is
    null for single-record conversations.
    """
    template = ChatTemplate()
    part_col = col(part) if part else lit(None).cast("long")
    records = records.select("conv_id", part_col.alias("part"), "record")
    parsed = format_turns(normalize_turns(records), template).select(
        "conv_id",
        "part",
        template.parse("formatted").alias("turns"),
        template.trained_text("formatted", "loss_mask").alias("trained"),
        length("formatted").alias("formatted_chars"),
    )
    sep = lit("\n")
    turn_texts = transform(
        "turns", lambda turn: concat(turn["role"], sep, turn["text"], sep)
    )
    texts = {"turns_sha256": array_join(turn_texts, ""), "loss_sha256": col("trained")}
    counts = {"n_turns": size("turns"), "loss_chars": length("trained")}
    metrics = parsed.withColumns(texts | counts)
    return digest_parts(
        metrics, "conv_id", "part", [*texts], [*counts, "formatted_chars"]
    ).select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        "loss_chars",
        "loss_sha256",
        "formatted_chars",
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the third marked ``held_out`` from training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", expr("crc32(binary(string(doc_id))) % 3 <=> 1"))
    model = language.train_language_model(docs.where("NOT held_out"))
    return language.predict_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count for a 150% mix capped at two epochs."""
    docs = read_table(spark, data_dir, "documents")
    planned = plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), MIX)
    return planned.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "shard"
    )


def repeated_passage_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages that occur in earlier documents.

    Return each document's total and removed word counts and a digest of its remaining words.
    """
    deduped = dedup_passages(read_table(spark, data_dir, "documents"), window=50)
    digest = sha2(array_join(words("text"), " "), 256)
    return deduped.select("doc_id", "n_words", "n_removed", digest.alias("kept_sha256"))


REPEATED_PASSAGE_DIGESTS_SQL = r"""
WITH words AS (
  SELECT doc_id, unnest(parts) AS word, generate_subscripts(parts, 1) AS number
  FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS parts FROM documents)
), windows AS (
  SELECT doc_id, number, string_agg(word, ' ') OVER w AS content FROM words
  WINDOW w AS (PARTITION BY doc_id ORDER BY number ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
  QUALIFY count(*) OVER w = 50
), later AS (
  FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY content)
), removed AS (
  SELECT DISTINCT doc_id, unnest(range(number, number + 50)) AS number, true AS gone FROM later
)
SELECT doc_id, count(word) AS n_words, count(gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY number) FILTER (gone IS NULL), ''))
           AS kept_sha256
FROM documents LEFT JOIN words USING (doc_id) LEFT JOIN removed USING (doc_id, number)
GROUP BY doc_id
"""
