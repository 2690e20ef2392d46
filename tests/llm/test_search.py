import math
import random

import pytest

from basketweave.llm.search import quantize, search_top_k
from basketweave.sources.tables import create_literal_df
from basketweave.staging import written
from tests.helpers import get_physical_plan, collect_sorted_rows
from tests.llm.corpora import add_conflicting_columns

SPARSE_VECTOR_SCHEMA = "vec_id LONG, terms ARRAY<INT>, weights ARRAY<LONG>"


def brute_force_top_k(queries, candidates, k):
    results = []
    for query_id, query in queries.items():
        scores = [
            (
                -sum(weight * vector.get(term, 0) for term, weight in query.items()),
                vec_id,
            )
            for vec_id, vector in candidates.items()
            if vec_id != query_id
        ]
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return sorted(results)


def table(spark, vectors):
    return create_literal_df(
        spark,
        [(i, [*v], [*v.values()]) for i, v in vectors.items()],
        SPARSE_VECTOR_SCHEMA,
    )


@pytest.mark.parametrize("block_entries", [60, 2**19])
def test_sparse_search_matches_brute_force_with_ties(spark, block_entries):
    rng = random.Random(1)
    vectors = {
        vec_id: {
            t: rng.randint(-2, 2) for t in range(12) if rng.random() < 1 / (t + 1.1)
        }
        for vec_id in range(-20, 100)
    }
    queries = {vec_id: vector for vec_id, vector in vectors.items() if vec_id % 3 == 0}
    result_df = search_top_k(
        table(spark, queries), table(spark, vectors), 7, block_entries
    )
    assert collect_sorted_rows(result_df) == brute_force_top_k(queries, vectors, 7)


def test_handles_edge_case_embeddings(spark):
    rows = [
        (1, [0.5, -0.0001]),
        (1, [0.5, -0.0001]),
        (2, [0.25]),
        (3, []),
        (4, [0.0, 1.0] * 3000),
    ]
    rows += [
        (5, None),
        (6, [1.0, None]),
        (7, [math.nan]),
        (8, [-math.inf]),
        (None, [1.0]),
    ]
    embeddings_df = create_literal_df(
        spark, rows, "vec_id LONG, embedding ARRAY<FLOAT>"
    )
    vectors_df = add_conflicting_columns(
        quantize(add_conflicting_columns(embeddings_df))
    )
    valid_vectors = {
        1: {0: 512, 1: -1},
        2: {0: 256},
        3: {},
        4: dict.fromkeys(range(1, 6000, 2), 1024),
    }
    assert collect_sorted_rows(
        search_top_k(vectors_df, vectors_df)
    ) == brute_force_top_k(valid_vectors, valid_vectors, 10)


def test_filter_on_sparse_vectors_does_not_recompute_quantization(spark):
    embeddings_df = create_literal_df(
        spark, [(1, [0.5])], "vec_id LONG, embedding ARRAY<FLOAT>"
    )
    vectors_df = quantize(written(embeddings_df)).where("size(terms) = size(weights)")
    assert get_physical_plan(vectors_df).count("FLOOR(") == 1


def test_ignores_sparse_vectors_with_nulls_or_mismatched_lengths(spark):
    rows = [
        (1, [0], [2]),
        (2, [0], [3]),
        (3, [0], [None]),
        (4, [None], [1]),
        (5, None, [1]),
    ]
    vectors_df = create_literal_df(
        spark, [*rows, (6, [0], None), (0, [0, 1], [9])], SPARSE_VECTOR_SCHEMA
    )
    assert collect_sorted_rows(search_top_k(vectors_df, vectors_df)) == [
        (1, 1, 2, 6),
        (2, 1, 1, 6),
    ]


def test_scores_saturate_on_int64_overflow(spark):
    vectors_df = table(
        spark, {1: {0: 2**40, 1: 1}, 2: {0: 2**40}, 3: {0: -(2**40)}, 4: {1: 5}}
    )
    assert collect_sorted_rows(
        search_top_k(vectors_df.where("vec_id = 1"), vectors_df)
    ) == [
        (1, 1, 2, 2**63 - 1),
        (1, 2, 4, 5),
        (1, 3, 3, -(2**63)),
    ]


def test_empty_input_or_self_match_returns_no_rows(spark):
    single_row_df = table(spark, {1: {0: 1}})
    empty_df = table(spark, {})
    for inputs in [
        (single_row_df, empty_df),
        (empty_df, single_row_df),
        (single_row_df, single_row_df),
    ]:
        assert search_top_k(*inputs).count() == 0
