"""Near-duplicate detection with SimHash (Charikar, 2002; Manku, Jain and Das Sarma, 2007).

Fingerprints are deduplicated first, so exact copies add only one row to the search. When split
into ``radius + 1`` blocks, two fingerprints within the Hamming radius match on at least one block,
so only those that share a block are compared, using :mod:`basketweave.llm.bit_slices`. Oversized
buckets are split recursively on their remaining bits, which bounds bucket size without losing any
edges. Tasks return spanning forests instead of pairs, and Spark merges these into connected
components.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    explode,
    expr,
    isnull,
    lit,
    map_from_arrays,
    row_number,
    struct,
    to_json,
    xxhash64,
)

from basketweave.llm.batches import (
    find_run_starts,
    iter_text_chunks,
    limit_arrow_batch_size,
    encode_utf8,
    rebatch_by_group,
)
from basketweave.llm.bit_slices import find_hamming_pairs
from basketweave.llm.frames import (
    DOCUMENT_KEY,
    select_docs_with_id,
    temp_column_name,
    checkpoint_phase,
    exclude_documents,
)
from basketweave.operators.graph import connected_components
from basketweave.staging import (
    checkpoint_reliably,
    join_staged_table,
    shuffle_join,
    stage,
)

SEED = 42

_BUCKET_KEY = ["mask", "bits"]
_ROWS_PER_COMPARISON = 8192


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a 64-bit SimHash: the bits set in over half of the text's XXH64 shingle hashes.

    ASCII letters are lower-cased, and repeated shingles count each time. A text with fewer than
    ``shingle_words`` words is a single shingle; a null text or one without words hashes to 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")

    @arrow_udf("LONG")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(raw, shingle_words) for raw in texts.to_pylist()], pa.int64()
        )

    return simhash(encode_utf8(text))


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2, bucket_rows: int = 4096
) -> DataFrame:
    """Return the ``doc_id``, ``fingerprint`` and ``component_id`` of each row.

    Rows are connected when their fingerprints differ in at most ``radius`` bits. ``component_id``
    is the smallest id in the connected component. ``bucket_rows`` is the threshold for splitting a
    bucket and does not affect the result.

    Texts are not truncated. Null, empty and blank texts share the fingerprint 0 and are matched
    like any other. Duplicate rows are preserved, rows with a null id are dropped, and empty input
    gives empty output. Other columns are ignored.
    """
    members = _members(docs, shingle_words, radius, bucket_rows)
    return members.select(
        "doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2, bucket_rows: int = 4096
) -> DataFrame:
    """Keep the lowest-id row of each :func:`find_near_duplicates` component, unchanged.

    Ties on id are broken by a hash of the row's content. Rows with a null id are excluded from
    near-duplicate matching and only deduplicated among themselves by exact text.
    """
    members = _members(docs, shingle_words, radius, bucket_rows)
    representatives = exclude_documents(
        docs, checkpoint_phase(members.where(struct(*DOCUMENT_KEY) != col("first")))
    )
    content_hash = xxhash64(to_json(struct("*")))
    row_num_col = temp_column_name()
    # Partition by the keys of the join above to avoid shuffling the texts a second time.
    doc_window = Window.partitionBy(
        coalesce("doc_id", lit(0)), isnull("doc_id"), F.hash("text"), xxhash64("text")
    )
    ranked = representatives.withColumn(
        row_num_col, row_number().over(doc_window.orderBy(content_hash))
    )
    return ranked.where(col(row_num_col) == 1).drop(row_num_col)


def link_fingerprints(
    fingerprints: DataFrame, radius: int, bucket_rows: int = 4096
) -> DataFrame:
    """Return edges (``a``, ``b``) between distinct ``fingerprint`` values.

    The edges give the same connected components as the full set of pairs within ``radius``.
    """
    if not 0 <= radius < 16:
        raise ValueError("the radius must be from 0 to 15")
    # A bucket with at most `radius` unmasked bits cannot be split any further.
    buckets = _buckets(fingerprints, radius, max(bucket_rows, 2**radius))
    sorted_buckets = buckets.repartition(*_BUCKET_KEY).sortWithinPartitions(
        *_BUCKET_KEY
    )
    return sorted_buckets.mapInArrow(
        partial(_link_buckets, radius=radius), "a LONG, b LONG"
    )


def _members(
    docs: DataFrame, shingle_words: int, radius: int, bucket_rows: int
) -> DataFrame:
    """Return each document with its ``fingerprint`` and its component's ``first`` document."""
    limit_arrow_batch_size(docs.sparkSession)
    fingerprint_col = fingerprint("text", shingle_words).alias("fingerprint")
    hashed_docs = checkpoint_phase(
        select_docs_with_id(docs).select(*DOCUMENT_KEY, fingerprint_col)
    )
    fingerprints = checkpoint_phase(
        hashed_docs.groupBy("fingerprint").agg(
            F.min(struct(*DOCUMENT_KEY)).alias("first")
        )
    )

    components = connected_components(
        link_fingerprints(fingerprints, radius, bucket_rows)
    )
    components = components.withColumnRenamed("node", "fingerprint")
    labelled = fingerprints.join(components, "fingerprint", "left")
    labelled = checkpoint_phase(
        labelled.withColumn("component", coalesce("component", "fingerprint"))
    )
    representatives = labelled.groupBy("component").agg(F.min("first").alias("first"))
    representative_lookup = shuffle_join(
        labelled.drop("first"), representatives, ["component"]
    )
    return shuffle_join(hashed_docs, representative_lookup, ["fingerprint"])


def _buckets(fingerprints: DataFrame, radius: int, max_rows: int) -> DataFrame:
    """Assign fingerprints to buckets of at most ``max_rows``, keyed by ``mask`` and ``bits``."""

    def split_buckets(df: DataFrame, masks: list[int]) -> DataFrame:
        parents = lit(masks).cast("ARRAY<LONG>")
        children = lit([_refine_masks(mask, radius) for mask in masks]).cast(
            "ARRAY<ARRAY<LONG>>"
        )
        child_mask = explode(map_from_arrays(parents, children)[col("mask")]).alias(
            "mask"
        )
        return df.select("fingerprint", child_mask).withColumn(
            "bits", expr("fingerprint & mask")
        )

    pending = split_buckets(fingerprints.selectExpr("fingerprint", "0L AS mask"), [0])
    finished = []
    while True:
        sizes = pending.groupBy(*_BUCKET_KEY).count()
        oversized = stage(
            sizes.where(col("count") > max_rows), masks="collect_set(mask)"
        )
        if not oversized.rows:
            return reduce(DataFrame.unionByName, finished, pending)
        finished.append(join_staged_table(pending, oversized, _BUCKET_KEY, "left_anti"))
        rows_to_split = join_staged_table(pending, oversized, _BUCKET_KEY, "left_semi")
        pending = checkpoint_reliably(
            split_buckets(rows_to_split, oversized.metrics["masks"]).distinct()
        )


def _refine_masks(mask: int, radius: int) -> list[int]:
    """Extend ``mask`` with each of ``radius + 1`` interleaved blocks of its unset bits.

    The masks are returned as signed longs.
    """
    free_bits = [bit for bit in range(64) if not mask >> bit & 1]
    blocks = (
        sum(1 << bit for bit in free_bits[i :: radius + 1]) for i in range(radius + 1)
    )
    return [((mask | block) + 2**63) % 2**64 - 2**63 for block in blocks]


def _simhash(text: bytes, shingle_words: int) -> int:
    bit_counts = np.zeros(64, np.uint32)
    num_shingles = 0
    for shingles in _iter_shingles(text, shingle_words):
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        num_shingles += len(hashes)
    return int(np.packbits(bit_counts > num_shingles // 2).view("<i8")[0])


def _iter_shingles(text: bytes, size: int) -> Iterator[Iterable[bytes]]:
    """Yield the shingles that end in each chunk of the text."""
    words, too_short = [], True
    for chunk in iter_text_chunks(text):
        words = words[max(0, len(words) - size + 1) :] + chunk.lower().split()
        too_short &= len(words) < size
        yield map(
            b" ".join, zip(*(words[shift:] for shift in range(size)), strict=False)
        )
    if words and too_short:
        yield [b" ".join(words)]


def _link_buckets(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for table in rebatch_by_group(batches, _BUCKET_KEY, _ROWS_PER_COMPARISON):
        fingerprints = table["fingerprint"].to_numpy()
        starts = find_run_starts(*(table[key].to_numpy() for key in _BUCKET_KEY))
        stops = np.append(starts[1:], len(fingerprints))
        left, right = find_hamming_pairs(
            fingerprints, np.repeat(stops, stops - starts), radius
        )
        yield pa.record_batch(
            _spanning_forest(fingerprints[left], fingerprints[right]), names=["a", "b"]
        )


def _spanning_forest(src: np.ndarray, dst: np.ndarray) -> list[np.ndarray]:
    """Return an edge from each non-root node to its root, the smallest node in its component."""
    nodes, endpoints = np.unique(np.append(src, dst), return_inverse=True)
    (src, dst), root = np.split(endpoints, 2), np.arange(len(nodes))
    while (unmerged := root[src] != root[dst]).any():
        src = root[src[unmerged]]
        dst = root[dst[unmerged]]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root[root] != root).any():
            root = root[root]
    non_root = nodes[root] != nodes
    return [nodes[non_root], nodes[root[non_root]]]
