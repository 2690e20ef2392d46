"""Exact top-k inner product search with term-at-a-time scoring.

Queries and candidates are hash-partitioned into blocks of bounded size, and each pair of blocks is
processed as one tile. Each tile builds an inverted index of its candidates, accumulates each
query's weighted postings into a dense score array and selects the top k with a partial sort. Spark
then merges the per-tile results. Nothing is broadcast, so both sides can be of any size.
"""

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    desc,
    explode,
    floor,
    forall,
    inline,
    lit,
    pmod,
    size,
    transform,
    xxhash64,
)

from basketweave.llm.batches import find_run_starts
from basketweave.llm.frames import record
from basketweave.llm.text import bind_once, index_range
from basketweave.operators.ordering import top_n_per_group

_TILE_KEY = ["query_block", "candidate_block"]
_INT64_INFO = np.iinfo(np.int64)

_Postings = dict[int, tuple[np.ndarray | slice, np.ndarray]]


def quantize(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Convert each ``embedding`` to a sparse integer vector: ``vec_id``, ``terms`` and ``weights``.

    Each component x becomes floor(scale * x), and zeros are omitted. Null vectors and vectors with
    a null or non-finite component are dropped. Other columns are ignored.
    """

    def to_sparse(levels: Column) -> Column:
        terms = F.filter(
            index_range(lit(0), size(levels)), lambda term: levels[term] != 0
        )
        return record(terms=terms, weights=F.filter(levels, lambda level: level != 0))

    is_finite = forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    levels = transform("embedding", lambda x: floor(x.cast("double") * scale))
    # Filters on a generator's output are not pushed down, so they do not repeat the quantisation.
    return embeddings.where(is_finite).select(
        "vec_id", inline(array(bind_once(levels, to_sparse)))
    )


def search_top_k(
    queries: DataFrame, candidates: DataFrame, k: int = 10, block_entries: int = 2**19
) -> DataFrame:
    """Return the top ``k`` candidates for each query.

    The result has ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``. Both inputs need
    ``vec_id``, distinct ``terms`` and matching integer ``weights``; other columns are ignored.
    Each block holds about ``block_entries`` weights.

    A query never matches its own id, ties go to the smaller id, and all candidates are returned if
    there are fewer than ``k``. Vectors with no common terms, including empty vectors, score 0.
    Scores are clamped to the int64 range. Rows with nulls (including array elements) or mismatched
    array lengths are dropped. Rows are deduplicated by id, keeping the one with the smallest
    content hash. If either input is empty, the result is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries, n_query_blocks = _assign_blocks(queries, "query_block", block_entries)
    candidates, n_candidate_blocks = _assign_blocks(
        candidates, "candidate_block", block_entries
    )

    def group_by_tile(vectors: DataFrame, other_block_col: str, n_blocks: int):
        block_ids = explode(index_range(lit(0), lit(n_blocks)))
        return vectors.withColumn(other_block_col, block_ids).groupBy(*_TILE_KEY)

    tile_results = (
        group_by_tile(queries, "candidate_block", n_candidate_blocks)
        .cogroup(group_by_tile(candidates, "query_block", n_query_blocks))
        .applyInArrow(
            lambda query_block, candidate_block: _search_tile(
                query_block, candidate_block, k
            ),
            "query_id LONG, vec_id LONG, score LONG",
        )
    )
    top_k = top_n_per_group(tile_results, ["query_id"], [desc("score"), "vec_id"], k)
    return top_k.selectExpr("query_id", "int(place) AS rank", "vec_id", "score")


def _assign_blocks(
    vectors: DataFrame, column: str, block_entries: int
) -> tuple[DataFrame, int]:
    """Return the valid vectors with their block id in ``column``, and the number of blocks."""
    vectors = vectors.selectExpr(
        "bigint(vec_id) AS vec_id",
        "cast(terms AS ARRAY<LONG>) AS terms",
        "cast(weights AS ARRAY<LONG>) AS weights",
    ).where(
        "vec_id IS NOT NULL AND size(terms) = size(weights)"
        " AND size(array_compact(concat(terms, weights))) = 2 * size(terms)"
    )
    n_entries = vectors.agg(F.sum(size("weights") + 1)).first()[0] or 0
    n_blocks = max(1, math.ceil(n_entries / block_entries))
    block = pmod(xxhash64("vec_id"), lit(n_blocks)).cast("int")
    return (
        vectors.withColumns({column: block, "content": xxhash64("terms", "weights")}),
        n_blocks,
    )


def _search_tile(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    query_ids, query_offsets, query_terms, query_weights = _to_csr_arrays(queries)
    ids, offsets, terms, weights = _to_csr_arrays(candidates)

    max_terms = int(np.diff(query_offsets).max(initial=0))
    if (
        _max_abs_weight(query_weights) * _max_abs_weight(weights) * max_terms
        > _INT64_INFO.max
    ):
        weights = weights.astype(object)
    postings = _build_inverted_index(offsets, terms, weights)

    hits = [np.empty((3, 0), np.int64)]
    for query_id, (start, stop) in zip(query_ids, pairwise(query_offsets), strict=True):
        scores = np.zeros(len(ids), weights.dtype)
        entries = query_terms[start:stop].tolist(), query_weights[start:stop].tolist()
        for term, weight in zip(*entries, strict=True):
            if term in postings:
                rows, values = postings[term]
                scores[rows] += weight * values
        eligible = np.flatnonzero(ids != query_id)
        scores = (
            scores[eligible].clip(_INT64_INFO.min, _INT64_INFO.max).astype(np.int64)
        )
        top_k = _top_k_indices(scores, k)
        hits.append(
            np.stack(
                [np.full(len(top_k), query_id), ids[eligible[top_k]], scores[top_k]]
            )
        )
    return pa.table(list(np.hstack(hits)), names=["query_id", "vec_id", "score"])


def _to_csr_arrays(vectors: pa.Table) -> tuple[np.ndarray, ...]:
    """Return the sorted distinct ids and their CSR row offsets, terms and weights."""
    vectors = vectors.sort_by([("vec_id", "ascending"), ("content", "ascending")])
    vectors = vectors.take(find_run_starts(vectors["vec_id"].to_numpy()))
    terms = vectors["terms"].combine_chunks()
    weights = vectors["weights"].combine_chunks()
    offsets = np.append(0, np.cumsum(terms.value_lengths().to_numpy()))
    ids = vectors["vec_id"].to_numpy()
    return ids, offsets, terms.flatten().to_numpy(), weights.flatten().to_numpy()


def _max_abs_weight(weights: np.ndarray) -> int:
    return max(int(weights.max(initial=0)), -int(weights.min(initial=0)))


def _build_inverted_index(
    offsets: np.ndarray, terms: np.ndarray, weights: np.ndarray
) -> _Postings:
    """Map each term to its rows and weights, stored densely if it occurs in over half the rows."""
    n_rows = len(offsets) - 1
    order = np.argsort(terms, kind="stable")
    rows = np.repeat(np.arange(n_rows), np.diff(offsets))[order]
    terms, weights = terms[order], weights[order]
    postings = {}
    for start, stop in pairwise([*find_run_starts(terms), len(terms)]):
        indices = rows[start:stop]
        values = weights[start:stop]
        if 2 * len(indices) > n_rows:
            dense = np.zeros(n_rows, weights.dtype)
            dense[indices] = values
            indices, values = slice(None), dense
        postings[int(terms[start])] = indices, values
    return postings


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` highest scores, breaking ties by lowest index."""
    if len(scores) <= k:
        return np.arange(len(scores))
    threshold = np.partition(scores, -k)[-k]
    above = np.flatnonzero(scores > threshold)
    return np.append(above, np.flatnonzero(scores == threshold)[: k - len(above)])
