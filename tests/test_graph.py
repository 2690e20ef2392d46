import random
from itertools import pairwise
from unittest import mock

import numpy
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from basketweave.operators.graph import bipartite_core, connected_components, page_rank
from basketweave.sources.tables import create_literal_df
from tests.helpers import collect_sorted_rows


def test_connected_components_of_chain_star_and_pair(spark, either_limits):
    chain = random.Random(19).sample(range(60), 60)
    star = [(199, leaf) for leaf in range(100, 110)]
    edges = [*pairwise(chain), *star, (301, 300), (300, 301)]
    components = connected_components(create_literal_df(spark, edges, "a INT, b INT"))
    nodes = sorted({node for edge in edges for node in edge})
    assert collect_sorted_rows(components) == [
        (node, node // 100 * 100) for node in nodes
    ]


def test_bipartite_core_prunes_until_convergence(spark, either_limits):
    core_edges = [(user, business) for user in (0, 1) for business in (0, 1)]
    chain_edges = [
        edge
        for step in range(1, 5)
        for edge in ((step + 1, step), (step + 1, step + 1))
    ]
    edges_df = create_literal_df(
        spark,
        [*core_edges, *core_edges, *chain_edges, (None, 0)],
        "user INT, business INT",
    )
    core_df = bipartite_core(edges_df, "user", "business", min_left=2, min_right=2)
    columns = ("user", "business", "left_degree", "right_degree")
    assert collect_sorted_rows(core_df, *columns) == [
        (*edge, 2, 2) for edge in core_edges
    ]


def test_page_rank_matches_power_iteration(spark, either_limits):
    weights = numpy.array([[0, 3, 5, 0], [3, 0, 4, 0], [5, 4, 0, 9], [0, 0, 9, 0]])
    expected_scores = numpy.full(4, 0.25)
    for _ in range(5):
        expected_scores = (
            0.15 / 4 + 0.85 * (expected_scores / weights.sum(axis=1)) @ weights
        )

    edges = [(a, b, weights[a, b]) for a, b in zip(*weights.nonzero(), strict=True)]
    ranks = collect_sorted_rows(
        page_rank(create_literal_df(spark, edges, "a INT, b INT, w INT"), iterations=5)
    )
    assert [degree for _, degree, _ in ranks] == [2, 2, 3, 1]
    assert [score for *_, score in ranks] == pytest.approx(expected_scores, rel=1e-12)


def test_page_rank_does_not_broadcast_scores(spark):
    ring_edges = [(node, (node + step) % 5, 1) for node in range(5) for step in (1, -1)]
    with mock.patch.object(F, "broadcast", wraps=broadcast) as broadcast_spy:
        ranks = collect_sorted_rows(
            page_rank(
                create_literal_df(spark, ring_edges, "a INT, b INT, w INT"),
                iterations=3,
            )
        )
    assert [score for *_, score in ranks] == pytest.approx([0.2] * 5, rel=1e-12)
    assert not broadcast_spy.called


def test_bipartite_core_broadcasts_only_removed_nodes(spark):
    core_edges = [(user, business) for user in range(10) for business in range(10)]
    edges_df = create_literal_df(
        spark, [*core_edges, (10, 9), (10, 10), (11, 10)], "user INT, business INT"
    )
    with mock.patch.object(F, "broadcast", wraps=broadcast) as broadcast_spy:
        core_df = bipartite_core(edges_df, "user", "business", min_left=2, min_right=2)
    assert collect_sorted_rows(core_df, "user", "business") == core_edges
    broadcast_rows = [
        collect_sorted_rows(call.args[0]) for call in broadcast_spy.call_args_list
    ]
    assert broadcast_rows == [[(11,)], [(10,)], [(10,)]]
