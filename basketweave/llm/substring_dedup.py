"""Cross-document passage deduplication using difference-cover anchors.

A *difference cover* is a set of residues modulo a period whose differences give every residue
(Burkhardt and Karkkainen, 2003). Whatever the offset between two copies of a passage, within one
period there is a word that falls on a cover position in both. It is therefore enough to hash short
*anchors* at those positions: for 50-word windows, 30-word anchors at 5 of every 21 positions.

Each occurrence of a shared anchor is matched only with the anchor's first occurrence, avoiding an
all-pairs comparison. A match is then extended in two steps. Anchors are at least one period long,
so those of one match overlap and merge into a *chain* of words known to be equal. The match may
extend past either end of the chain by less than a period. Windows that cross these boundaries are
hashed in both documents and compared across the corpus, which also finds text that two later
documents share beyond their match with the first.
"""

from collections.abc import Callable, Iterator
from itertools import combinations, count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat_ws, explode, expr, inline, when

from basketweave.llm.batches import limit_arrow_batch_size, encode_utf8
from basketweave.llm.frames import (
    DOCUMENT_KEY,
    select_docs_with_id,
    record,
    checkpoint_phase,
    shuffled,
    join_document_results,
)
from basketweave.llm.text import (
    bind_once,
    total_span_length,
    merge_spans,
    remove_spans,
    split_words_with_whitespace,
    spans_or_empty,
)

# Periods of the form q * q + q + 1, whose difference covers need only q + 1 residues.
_PERIODS = (1, 3, 7, 13, 21, 31)


def difference_cover(period: int) -> tuple[int, ...]:
    """Return the lexicographically first minimum-size difference cover modulo ``period``."""
    candidates = (
        (0, *rest) for size in count() for rest in combinations(range(1, period), size)
    )
    return next(
        c for c in candidates if len({(a - b) % period for a in c for b in c}) == period
    )


def dedup_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller id.

    Words are compared exactly, ignoring the whitespace between them, and matches are found on the
    original input. Removing a word also removes its trailing whitespace.

    Every row is returned with the remaining ``text``, ``n_words``, ``n_removed`` and the spans of
    ``removed`` words. These overwrite columns of the same name; other columns are preserved. Null
    texts, texts shorter than a window and rows with a null id are unchanged. Rows with the same id,
    identical or not, are not deduplicated against each other. Texts are not truncated, and empty
    input gives empty output.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    period = max(period for period in _PERIODS if 2 * period <= window + 1)
    limit_arrow_batch_size(docs.sparkSession)
    texts = select_docs_with_id(docs).select(
        *DOCUMENT_KEY, encode_utf8("text").alias("bytes")
    )
    chains = checkpoint_phase(_find_match_chains(texts, period, window - period + 1))
    interior_matches = chains.where(f"first_id < doc_id AND stop - start >= {window}")
    boundary_matches = _find_duplicate_windows(
        texts, _find_boundary_spans(chains, period, window), window
    )
    spans = boundary_matches.unionByName(
        interior_matches.select(*boundary_matches.columns)
    )

    def build_result(duplicates: Column) -> Column:
        removed = spans_or_empty(duplicates["spans"])

        def build_from_tokens(tokens: Column) -> Column:
            remaining = concat_ws("", remove_spans(tokens, removed))
            return record(
                text=when(duplicates.isNull(), col("text")).otherwise(remaining),
                n_words=F.size(tokens).cast("long"),
                n_removed=total_span_length(removed),
                removed=removed,
            )

        return bind_once(split_words_with_whitespace("text"), build_from_tokens)

    return join_document_results(
        docs, checkpoint_phase(merge_spans(spans, DOCUMENT_KEY)), build_result
    )


def _hash_windows(
    texts: DataFrame, length: int, select_windows: Callable[[dict, int], np.ndarray]
) -> DataFrame:
    """Return the ``start`` and 128-bit hash (``high``, ``low``) of windows of ``length`` words.

    ``select_windows`` takes a row and its window count, and returns a mask of the windows to hash.
    """

    def hash_row(row: dict) -> tuple[np.ndarray, bytes]:
        normalised = b" ".join([b"", *row["bytes"].split(), b""])
        spaces = np.flatnonzero(np.frombuffer(normalised, np.uint8) == ord(" "))
        starts = np.flatnonzero(select_windows(row, max(0, len(spaces) - length)))
        bounds = zip(
            spaces[starts].tolist(), spaces[starts + length].tolist(), strict=True
        )
        return starts, b"".join(
            [xxhash.xxh128_digest(normalised[a:b]) for a, b in bounds]
        )

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            starts, digests = zip(*map(hash_row, batch.to_pylist()), strict=True)
            row_indices = np.repeat(
                np.arange(len(batch)), [len(row_starts) for row_starts in starts]
            )
            high, low = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T
            columns = {
                "start": np.concatenate(starts).astype(np.int32),
                "high": high,
                "low": low,
            }
            yield pa.record_batch(
                {name: batch[name].take(row_indices) for name in DOCUMENT_KEY} | columns
            )

    schema = "doc_id LONG, variant INT, start INT, high LONG, low LONG"
    return texts.withColumn("doc_id", col("doc_id").cast("long")).mapInArrow(
        hash_batches, schema
    )


def _find_match_chains(texts: DataFrame, period: int, length: int) -> DataFrame:
    """Find word spans that match document ``first_id`` at a relative offset of ``shift`` words."""
    cover_mask = np.isin(np.arange(period), difference_cover(period))
    hashed = _hash_windows(
        texts,
        length,
        lambda _, num_windows: cover_mask[np.arange(num_windows) % period],
    )
    # Half the hash is enough here, because it takes several aligned anchors to remove a passage.
    anchors = checkpoint_phase(
        hashed.select(*DOCUMENT_KEY, "start", col("high").alias("anchor"))
    )
    # Pack variant and position into one long to keep this a hash aggregation. Any occurrence in the
    # first document is valid, and checkpointing keeps the choice stable.
    first_occurrences = anchors.groupBy("anchor").agg(
        expr("min(doc_id) AS first_id"),
        expr("max(doc_id) AS last_id"),
        expr("min_by(shiftleft(bigint(variant), 32) | start, doc_id) AS place"),
    )
    shared_anchors = checkpoint_phase(
        first_occurrences.where("first_id < last_id").drop("last_id")
    )
    matches = anchors.join(shuffled(shared_anchors), "anchor").selectExpr(
        *DOCUMENT_KEY,
        "start",
        f"start + {length} AS stop",
        "first_id",
        "int(shiftright(place, 32)) AS first_variant",
        f"int(place & {2**32 - 1}) - start AS shift",
    )
    matches = matches.where(
        "doc_id != first_id OR variant != first_variant OR shift != 0"
    )
    alignment_key = [*DOCUMENT_KEY, "first_id", "first_variant", "shift"]
    chains = merge_spans(matches.repartition(*alignment_key), alignment_key)
    return chains.select(*alignment_key, inline("spans"))


def _find_boundary_spans(chains: DataFrame, period: int, window: int) -> DataFrame:
    """Return per-document ``spans`` of start positions for windows that cross a chain boundary."""
    both_sides = chains.selectExpr(
        "stack(2, doc_id, variant, start, stop, first_id, first_variant, start + shift,"
        " stop + shift) AS (doc_id, variant, start, stop)"
    )
    starts = array(col("start") - (period - 1), col("stop") - (window - 1))
    boundaries = both_sides.select(
        *DOCUMENT_KEY, explode(starts).alias("start")
    ).distinct()
    return checkpoint_phase(
        merge_spans(
            boundaries.withColumn("stop", col("start") + (period - 1)), DOCUMENT_KEY
        )
    )


def _find_duplicate_windows(
    texts: DataFrame, boundary_spans: DataFrame, window: int
) -> DataFrame:
    """Find windows that start in ``boundary_spans`` and also occur in a lower-id document."""

    def build_window_mask(row: dict, num_windows: int) -> np.ndarray:
        mask = np.zeros(num_windows, bool)
        for span in row["spans"]:
            mask[max(0, span["start"]) : max(0, span["stop"])] = True
        return mask

    windows = checkpoint_phase(
        _hash_windows(
            texts.join(shuffled(boundary_spans), DOCUMENT_KEY),
            window,
            build_window_mask,
        )
    )
    first_occurrences = windows.groupBy("high", "low").agg(
        expr("min(doc_id) AS first_id"), expr("max(doc_id) AS last_id")
    )
    shared_hashes = checkpoint_phase(
        first_occurrences.where("first_id < last_id").drop("last_id")
    )
    duplicates = windows.join(shuffled(shared_hashes), ["high", "low"]).where(
        "doc_id > first_id"
    )
    return duplicates.selectExpr(*DOCUMENT_KEY, "start", f"start + {window} AS stop")
