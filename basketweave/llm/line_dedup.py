"""Deduplicate runs of lines using only built-in Spark functions.

Every sliding window of three lines is hashed. An aggregation finds the first occurrence of each
duplicate window, and the other occurrences are merged into spans of lines to remove. Only hashes
and positions are shuffled until the spans are joined back to the documents. A hot key, such as a
window shared by a third of all documents, is partially aggregated before the shuffle, and adaptive
query execution splits the skewed join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    btrim,
    col,
    count,
    inline,
    lit,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from basketweave.llm.frames import (
    DOCUMENT_KEY,
    select_docs_with_id,
    record,
    apply_text_transform,
    checkpoint_phase,
    shuffled,
    join_document_results,
)
from basketweave.llm.text import (
    WORD_PATTERN,
    bind_once,
    total_span_length,
    merge_spans,
    remove_spans,
    index_range,
    spans_or_empty,
)

_WHITESPACE_CHARS = " \t\x0b\x0c\r"


def dedup_lines(docs: DataFrame, window: int = 3) -> DataFrame:
    """Remove every run of ``window`` lines that also occurs earlier in the corpus.

    Lines are split on line feeds and compared with surrounding whitespace trimmed. Windows skip
    blank lines, which are removed only if they fall inside a removed window. Occurrences are ordered
    by ``doc_id``, then by line number within a text, and are matched against the original input.

    Every row is returned with the remaining ``text``, ``n_lines``, ``n_removed`` and the spans of
    ``removed`` lines. Existing columns with these names are overwritten; all others are preserved.
    Null and empty texts (which have no lines), texts shorter than a window and rows with a null id
    are unchanged. Duplicate rows count as one document and get the same result; different texts
    with the same id are ordered by hash. Texts are not truncated, and empty input yields no rows.
    """
    if window < 1:
        raise ValueError("a window has at least one line")
    windows_df = checkpoint_phase(
        select_docs_with_id(docs).select(
            *DOCUMENT_KEY, inline(_hash_line_windows(window))
        )
    )
    position = struct(*DOCUMENT_KEY, "start")
    stats_df = windows_df.groupBy("high", "low").agg(
        F.min(position).alias("first"), count("*").alias("n")
    )
    duplicate_keys_df = checkpoint_phase(stats_df.where("n > 1").drop("n"))
    duplicates_df = windows_df.join(shuffled(duplicate_keys_df), ["high", "low"]).where(
        position != col("first")
    )

    def build_output(doc_result: Column) -> Column:
        spans = spans_or_empty(doc_result["spans"])
        text = col("text")
        deduped_text = array_join(remove_spans(_split_lines(), spans), "\n")
        return record(
            text=when(doc_result.isNull(), text).otherwise(deduped_text),
            n_lines=when(text != "", size(_split_lines())).otherwise(0).cast("long"),
            n_removed=total_span_length(spans),
            removed=spans,
        )

    return join_document_results(
        docs, checkpoint_phase(merge_spans(duplicates_df, DOCUMENT_KEY)), build_output
    )


def drop_repeated_lines(docs: DataFrame, window: int = 3) -> DataFrame:
    """Apply :func:`dedup_lines`, keeping only the input columns and dropping rows that become blank."""
    has_content = (col("n_removed") == 0) | col("text").rlike(WORD_PATTERN)
    return apply_text_transform(
        docs, ["doc_id"], lambda df: dedup_lines(df, window).where(has_content)
    )


def _split_lines() -> Column:
    return split("text", "\n")


def _hash_line_windows(window: int) -> Column:
    """Return the line span and 96-bit hash (split across two fields) of each window in a text."""

    def hash_line(line: Column, line_number: Column) -> Column:
        return when(line != "", record(number=line_number, content=xxhash64(line)))

    def hash_window(nonblank_lines: Column, start: Column) -> Column:
        lines = [nonblank_lines[start + offset] for offset in range(window)]
        line_hashes = [line["content"] for line in lines]
        return record(
            high=xxhash64(*line_hashes),
            low=F.hash(*line_hashes),
            start=lines[0]["number"],
            stop=lines[-1]["number"] + 1,
        )

    def build_windows(nonblank_lines: Column) -> Column:
        starts = index_range(lit(0), size(nonblank_lines) - window + 1)
        return transform(starts, lambda start: hash_window(nonblank_lines, start))

    trimmed = transform(
        _split_lines(), lambda line: btrim(line, lit(_WHITESPACE_CHARS))
    )
    return bind_once(array_compact(transform(trimmed, hash_line)), build_windows)
