"""Exact deduplication of long byte sequences using sharded suffix arrays.

A corpus is too large to index on one machine, so it is sharded to co-locate identical windows:

1. A window's *minimizer* is the smallest hash among its short substrings. Identical windows have
   the same minimizer, so a window whose minimizer occurs once is unique and need not be indexed.
2. A repeated minimizer's first location is its partition key, ``home``. Adjacent windows with the
   same key are extracted as one segment (``piece``), so a copied passage is shuffled once, to the
   partition of its original.
3. Segments are deduplicated, and those with the same partition key are indexed together:
   :mod:`basketweave.llm.bwt` finds the suffixes whose common prefix spans a full window.
4. A skewed key too large for one shard is salted across several. Each shard emits a hash of every
   distinct window, at most one per byte. The hashes are grouped into as many buckets as the key
   has shards to find cross-shard duplicates.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    concat_ws,
    count,
    expr,
    inline,
    sha2,
    substring,
    transform,
    unhex,
    when,
)

from basketweave.llm.batches import (
    find_run_starts,
    limit_arrow_batch_size,
    encode_utf8,
    rebatch_by_group,
)
from basketweave.llm.bwt import build_lcp_array, build_suffix_array
from basketweave.llm.frames import (
    DOCUMENT_KEY,
    select_docs_with_id,
    record,
    checkpoint_phase,
    shuffled,
    join_document_results,
)
from basketweave.llm.text import (
    SPANS_TYPE,
    bind_once,
    total_span_length,
    complement_spans,
    merge_spans,
    spans_or_empty,
)
from basketweave.staging import join_staged_table, shuffle_join, stage

# Texts are processed in chunks of this many windows, which also caps the length of a segment.
_CHUNK_SIZE = 2**14
_SEPARATOR = 256
_PIECES_PER_BUNDLE = 64
# The base of the rolling hash: 2**64 divided by the golden ratio.
_HASH_BASE = 0x9E3779B97F4A7C15


def dedup_bytes(
    docs: DataFrame, min_length: int = 200, shard_bytes: int = 2**19
) -> DataFrame:
    """Remove every sequence of ``min_length`` UTF-8 bytes that occurs more than once.

    All occurrences are removed, including the first, so no tie-breaking is needed. Occurrences may
    overlap or be in the same text, but never span texts, and are found on the original input.
    ``shard_bytes`` sets the size of each index and does not affect the result.

    Every row is returned with ``n_bytes``, the maximal spans of ``removed`` bytes, and ``kept``,
    the remaining bytes, which may contain partial characters. These overwrite columns of the same
    name; other columns are preserved. Null texts are treated as empty, texts are not truncated, and
    a duplicate row counts as a second occurrence. Rows with a null id are excluded from matching
    and keep all their bytes. Empty input gives empty output.
    """
    if min_length < 1:
        raise ValueError("min_length must be at least 1")
    limit_arrow_batch_size(docs.sparkSession)
    texts = select_docs_with_id(docs).select(
        *DOCUMENT_KEY, encode_utf8("text").alias("bytes")
    )
    segments = checkpoint_phase(_pieces(texts, _partition_spans(texts, min_length)))
    duplicate_spans = _find_duplicate_spans(segments, min_length, shard_bytes)
    matched_segments = shuffle_join(
        segments.select(*DOCUMENT_KEY, "offset", "digest"), duplicate_spans, ["digest"]
    )
    spans = matched_segments.select(
        *DOCUMENT_KEY, "offset", inline("spans")
    ).selectExpr(*DOCUMENT_KEY, "offset + start AS start", "offset + stop AS stop")

    def build_result(duplicates: Column) -> Column:
        removed = spans_or_empty(duplicates["spans"])
        return record(
            n_bytes=F.length(encode_utf8("text")).cast("long"),
            removed=removed,
            kept=when(duplicates.isNull(), encode_utf8("text")).otherwise(
                _remove_byte_spans(encode_utf8("text"), removed)
            ),
        )

    return join_document_results(
        docs, checkpoint_phase(merge_spans(spans, DOCUMENT_KEY)), build_result
    )


def _partition_spans(texts: DataFrame, length: int) -> DataFrame:
    """Return each document's ``cuts``: byte spans whose windows share a ``home`` partition key."""
    runs = checkpoint_phase(
        texts.mapInArrow(
            partial(_minimizer_runs, length=length),
            "doc_id LONG, variant INT, start INT, windows INT, minimizer LONG, seen INT",
        )
    ).withColumn("stretch", expr(f"start div {_CHUNK_SIZE}"))
    # Collisions are harmless: chunks with the same key are just indexed together.
    chunk_key = expr("shiftleft(doc_id, 16) ^ stretch")
    minimizer_stats = runs.groupBy("minimizer").agg(
        F.min(chunk_key).alias("home"), F.sum("seen").alias("seen")
    )
    partition_keys = checkpoint_phase(minimizer_stats.where("seen > 1").drop("seen"))

    keyed_runs = runs.join(shuffled(partition_keys), "minimizer").withColumn(
        "stop", expr("start + windows")
    )
    merged = merge_spans(
        keyed_runs.repartition(*DOCUMENT_KEY), [*DOCUMENT_KEY, "stretch", "home"]
    )
    segment_span = record(
        home=col("home"), start=col("start"), stop=col("stop") + (length - 1)
    )
    spans = merged.select(*DOCUMENT_KEY, "home", inline("spans"))
    return checkpoint_phase(
        spans.groupBy(*DOCUMENT_KEY).agg(collect_list(segment_span).alias("cuts"))
    )


def _pieces(texts: DataFrame, segment_spans: DataFrame) -> DataFrame:
    def extract_segments(raw: Column) -> Column:
        return transform(
            "cuts",
            lambda span: record(
                home=span["home"], offset=span["start"], piece=_slice_bytes(raw, span)
            ),
        )

    texts_with_spans = texts.join(shuffled(segment_spans), DOCUMENT_KEY)
    segments = texts_with_spans.select(
        *DOCUMENT_KEY, inline(bind_once(col("bytes"), extract_segments))
    )
    return segments.withColumn("digest", unhex(substring(sha2("piece", 256), 1, 32)))


def _find_duplicate_spans(
    segments: DataFrame, length: int, shard_bytes: int
) -> DataFrame:
    """Return the byte ``spans`` covered by duplicate windows for each segment ``digest``."""
    sized = segments.withColumn("size", F.length("piece"))
    segment_sizes = sized.select("home", "digest", "size").distinct()
    shard_counts = segment_sizes.groupBy("home").agg(
        ceil(F.sum("size") / shard_bytes).alias("shards")
    )
    skewed_keys = stage(shard_counts.where("shards > 1"))

    deduplicated = sized.groupBy("home", "digest", "piece", "size").agg(
        count("*").alias("copies")
    )
    salt = expr("coalesce(pmod(xxhash64(digest), shards), -1)")
    salted = join_staged_table(deduplicated, skewed_keys, ["home"], "left").withColumn(
        "salt", salt
    )
    indexed = checkpoint_phase(
        salted.repartition("home", "salt")
        .sortWithinPartitions("home", "salt", "digest")
        .mapInArrow(
            partial(_index_shards, length=length, shard_bytes=shard_bytes),
            f"home LONG, shards LONG, digest BINARY, repeated {SPANS_TYPE}, piece BINARY,"
            " passed_on ARRAY<INT>",
        )
    )
    bundles = indexed.where("shards > 1").mapInArrow(
        partial(_bundle_windows, length=length),
        "home LONG, bucket LONG, windows ARRAY<STRUCT<code: LONG, digest: BINARY, start: INT>>",
    )
    cross_shard_matches = bundles.groupBy("home", "bucket").applyInArrow(
        _find_cross_shard_matches, "digest BINARY, start INT"
    )
    cross_shard_matches = cross_shard_matches.withColumn("stop", col("start") + 1)
    starts = indexed.select("digest", inline("repeated")).unionByName(
        cross_shard_matches
    )
    return merge_spans(
        starts.withColumn("stop", col("stop") + (length - 1)), ["digest"]
    )


def _slice_bytes(raw: Column, span: Column) -> Column:
    return substring(raw, span["start"] + 1, span["stop"] - span["start"])


def _remove_byte_spans(raw: Column, spans: Column) -> Column:
    """Return the bytes outside ``spans``. Casts between binary and string are lossless."""

    def concat_remaining(data: Column) -> Column:
        parts = transform(
            complement_spans(spans, F.length(data)), lambda gap: _slice_bytes(data, gap)
        )
        return concat_ws("", parts.cast("ARRAY<STRING>")).cast("binary")

    return bind_once(raw, concat_remaining)


def _minimizer_runs(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Yield runs of consecutive windows that share a minimizer.

    ``seen`` is the number of times the minimizer occurs in the run's chunk, capped at 2.
    """
    width = max(1, length // 3)
    powers, inverses = (
        np.cumprod(np.full(_CHUNK_SIZE + length, base, np.uint64))
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
    )

    def find_chunk_runs(chunk: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(chunk) + 1, np.uint64)
        np.cumsum(chunk * powers[1 : len(sums)], out=sums[1:])
        hashes = ((sums[width:] - sums[:-width]) * inverses[: len(sums) - width]).view(
            np.int64
        )
        minimizers, span = hashes, 1
        while step := min(span, length - width + 1 - span):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            span = span + step
        starts = find_run_starts(minimizers)
        run_lengths = np.diff(starts, append=len(minimizers))
        # A run can contain duplicate windows only if its minimizer repeats within the chunk.
        sorted_hashes = np.sort(hashes)
        counts = sorted_hashes.searchsorted(
            minimizers[starts], "right"
        ) - sorted_hashes.searchsorted(minimizers[starts])
        return np.stack(
            [starts, run_lengths, minimizers[starts], np.minimum(counts, 2)]
        )

    for batch in batches:
        batch_runs = [np.empty((4, 0), np.int64)]
        row_indices = [np.empty(0, np.int64)]
        for row_index, raw in enumerate(batch["bytes"].to_pylist()):
            text = np.frombuffer(raw, np.uint8)
            for offset in range(0, len(text) - length + 1, _CHUNK_SIZE):
                runs = find_chunk_runs(text[offset : offset + _CHUNK_SIZE + length - 1])
                runs[0] += offset
                batch_runs.append(runs)
                row_indices.append(np.full(runs.shape[1], row_index))
        starts, run_lengths, minimizers, counts = np.hstack(batch_runs)
        doc_keys = batch.select(DOCUMENT_KEY).take(np.concatenate(row_indices))
        yield pa.record_batch(
            {
                "doc_id": doc_keys["doc_id"].cast(pa.int64()),
                "variant": doc_keys["variant"],
                "start": starts.astype(np.int32),
                "windows": run_lengths.astype(np.int32),
                "minimizer": minimizers,
                "seen": counts.astype(np.int32),
            }
        )


def _index_shards(
    batches: Iterator[pa.RecordBatch], length: int, shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Find duplicate windows within each shard using a suffix array.

    For each segment, ``repeated`` holds the spans of duplicate window starts, and ``passed_on``
    holds the window starts to compare across shards.
    """
    for shard in rebatch_by_group(
        batches, ["home", "salt"], shard_bytes, weight="size"
    ):
        sizes = shard["size"].to_numpy()
        segments = shard["piece"].to_pylist()
        symbols = np.frombuffer(b"".join(segments), np.uint8).astype(np.uint16)
        text = np.insert(symbols, np.cumsum(sizes), _SEPARATOR)
        bounds = np.append(0, np.cumsum(sizes + 1))
        is_full_window = np.arange(len(text)) + length < np.repeat(
            bounds[1:], sizes + 1
        )

        suffix_array = build_suffix_array(text, length)
        matches_previous = build_lcp_array(text[suffix_array - 1], length) == length
        is_duplicate = np.repeat(shard["copies"].to_numpy() > 1, sizes + 1)
        is_duplicate[suffix_array[matches_previous | np.roll(matches_previous, -1)]] = (
            True
        )
        edges = np.flatnonzero(np.diff(is_duplicate & is_full_window, prepend=False))

        is_salted = shard["salt"].to_numpy() >= 0
        cross_shard_mask = np.repeat(is_salted, sizes + 1) & is_full_window
        cross_shard_mask[suffix_array[matches_previous]] = False

        starts = _split_offsets_by_piece(edges[::2], bounds)
        stops = _split_offsets_by_piece(edges[1::2], bounds)
        spans = pa.StructArray.from_arrays(
            [starts.values, stops.values], ["start", "stop"]
        )
        yield pa.record_batch(
            {
                **{
                    name: shard[name].combine_chunks()
                    for name in ("home", "shards", "digest")
                },
                "repeated": pa.ListArray.from_arrays(starts.offsets, spans),
                "piece": pa.array(segments, pa.binary(), mask=~is_salted),
                "passed_on": _split_offsets_by_piece(
                    np.flatnonzero(cross_shard_mask), bounds
                ),
            }
        )


def _bundle_windows(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Hash the ``passed_on`` windows and group them into buckets for cross-shard matching.

    One half of the hash selects the bucket, and the other is the ``code`` to match on.
    """
    for batch in batches:
        for offset in range(0, len(batch), _PIECES_PER_BUNDLE):
            segments = batch.slice(offset, _PIECES_PER_BUNDLE)
            segments_with_starts = zip(
                segments["piece"].to_pylist(),
                segments["passed_on"].to_pylist(),
                strict=True,
            )
            hashes = (
                xxhash.xxh128_digest(segment[start : start + length])
                for segment, starts in segments_with_starts
                for start in starts
            )
            match_hash, bucket_hash = (
                np.frombuffer(b"".join(hashes), np.int64).reshape(-1, 2).T
            )
            segment_indices = np.repeat(
                np.arange(len(segments)), segments["passed_on"].value_lengths()
            )
            partition_key, num_shards = (
                segments[name].to_numpy()[segment_indices]
                for name in ("home", "shards")
            )
            columns = [
                pa.array(match_hash),
                segments["digest"].take(segment_indices),
                segments["passed_on"].flatten(),
            ]
            windows = pa.StructArray.from_arrays(columns, ["code", "digest", "start"])

            order = np.lexsort([bucket_hash % num_shards, partition_key])
            partition_key = partition_key[order]
            bucket = (bucket_hash % num_shards)[order]
            group_starts = find_run_starts(partition_key, bucket)
            window_lists = pa.ListArray.from_arrays(
                [*group_starts, len(order)], windows.take(order)
            )
            yield pa.record_batch(
                {
                    "home": partition_key[group_starts],
                    "bucket": bucket[group_starts],
                    "windows": window_lists,
                }
            )


def _find_cross_shard_matches(bundles: pa.Table) -> pa.Table:
    """Return the windows in a bucket whose hash ``code`` occurs in more than one shard."""
    windows = pa.Table.from_struct_array(bundles["windows"].combine_chunks().flatten())
    _, inverse, counts = np.unique(
        windows["code"].to_numpy(), return_inverse=True, return_counts=True
    )
    return windows.select(["digest", "start"]).filter(counts[inverse] > 1)


def _split_offsets_by_piece(positions: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    """Split sorted shard positions into one list per segment, relative to the segment's start."""
    offsets = np.searchsorted(positions, bounds)
    relative = positions - np.repeat(bounds[:-1], np.diff(offsets))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), relative.astype(np.int32))
