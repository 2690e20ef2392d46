"""Iterative graph algorithms. Each iteration is a few joins, with its state in shared storage."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from basketweave import limits
from basketweave.staging import (
    StagedTable,
    checkpoint_reliably,
    join_staged_table,
    shuffle_join,
    stage,
    written,
)

# PageRank iterations that run as one job before the scores are checkpointed.
_ITERATIONS_PER_CHECKPOINT = 4

# Restage the remaining edges after this many peeling rounds, or once one node per this many
# edges has been removed.
_PEELS_PER_REWRITE = 4
_EDGES_PER_PEELED_NODE = 100


def bipartite_core(
    edges: DataFrame, left_col: str, right_col: str, min_left: int, min_right: int
) -> DataFrame:
    """Return the largest set of distinct edges in which every node meets its side's minimum degree.

    Adds ``left_degree`` and ``right_degree``, counted within the core. Low-degree nodes are peeled
    from each side in turn until convergence. Each round joins only the nodes it removes, so the
    total broadcast size scales with the number of nodes rather than the number of rounds.
    """
    staged_edges = stage(edges.select(left_col, right_col).dropna().distinct())
    core_edges, removed_counts = staged_edges.df, []

    def count_degrees(df: DataFrame, node_col: str, degree_col: str) -> DataFrame:
        return df.groupBy(node_col).agg(expr(f"count(*) AS {degree_col}"))

    for iteration, (node_col, min_degree) in enumerate(
        cycle([(left_col, min_left), (right_col, min_right)])
    ):
        low_degree_nodes = stage(
            count_degrees(core_edges, node_col, "_degree")
            .where(f"_degree < {min_degree}")
            .select(node_col)
        )
        if not low_degree_nodes.rows:
            if iteration:
                break
            continue
        core_edges = join_staged_table(
            core_edges, low_degree_nodes, [node_col], "left_anti"
        )
        removed_counts.append(low_degree_nodes.rows)
        if (
            len(removed_counts) == _PEELS_PER_REWRITE
            or sum(removed_counts) * _EDGES_PER_PEELED_NODE >= staged_edges.rows
        ):
            staged_edges = stage(core_edges)
            core_edges, removed_counts = staged_edges.df, []
    with_left_degree = shuffle_join(
        core_edges, count_degrees(core_edges, left_col, "left_degree"), [left_col]
    )
    return shuffle_join(
        with_left_degree,
        count_degrees(core_edges, right_col, "right_degree"),
        [right_col],
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Return each linked ``node`` with its ``component``, labelled by the smallest node in it.

    ``links`` has two columns of nodes. Large-star and small-star steps (Kiveris et al., 2014)
    alternate until every component is a star, so even a long chain takes few iterations.
    """
    links = links.toDF("a", "b").where("a != b")
    edges = checkpoint_reliably(
        links.selectExpr("greatest(a, b) AS node", "least(a, b) AS other")
    )
    while True:
        symmetric_edges = edges.selectExpr(
            "stack(2, node, other, other, node) AS (node, other)"
        )
        nodes = stage(
            symmetric_edges.groupBy("node").agg(
                expr("least(node, min(other)) AS component"), expr("count(*) AS degree")
            ),
            unsettled="count_if(component < node AND degree > 1)",
        )
        if not nodes.metrics["unsettled"]:
            return nodes.df.select("node", "component")
        large_star = join_staged_table(
            symmetric_edges.where("other > node"), nodes, ["node"]
        )
        large_star = large_star.selectExpr("other AS node", "component AS other")
        edges = written(_small_star(large_star))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node, and all its smaller neighbours, to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(expr("min(other) AS smallest"))
    return (
        shuffle_join(edges, min_neighbours, ["node"])
        .selectExpr("if(other = smallest, node, other) AS node", "smallest AS other")
        .distinct()
    )


def page_rank(edges: DataFrame, iterations: int, damping: float = 0.85) -> DataFrame:
    """Return each ``node`` with its ``degree`` and PageRank ``score`` after ``iterations`` rounds.

    ``edges`` has the columns source, target and weight, and lists every edge in both directions.
    """
    edges = checkpoint_reliably(edges.toDF("node", "target", "weight"))
    nodes = stage(
        edges.groupBy("node").agg(
            expr("count(*) AS degree"), expr("sum(weight) AS strength")
        )
    )
    transitions = shuffle_join(edges, nodes.df, ["node"])
    transitions = transitions.selectExpr("node", "target", "weight / strength AS share")
    uniform_score = 1 / max(nodes.rows, 1)
    new_score = (1 - damping) * uniform_score + damping * expr("sum(score * share)")

    scores = nodes.df.select("node", lit(uniform_score).alias("score"))
    with _prepartitioned_join(checkpoint_reliably(transitions), nodes) as join_scores:
        for remaining in reversed(range(iterations)):
            contributions = join_scores(scores).groupBy(expr("target AS node"))
            scores = contributions.agg(new_score.alias("score"))
            if remaining % _ITERATIONS_PER_CHECKPOINT == 0:
                scores = checkpoint_reliably(scores)
    return shuffle_join(scores, nodes.df, ["node"]).select("node", "degree", "score")


@contextmanager
def _prepartitioned_join(
    edges: DataFrame, nodes: StagedTable
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins ``edges`` to one value per node without reshuffling the edges.

    The edges are partitioned once, with hub nodes salted into several blocks to limit skew. The
    values are never broadcast, even when small, as that would send them all through the driver on
    every iteration.
    """
    num_blocks = expr(f"ceil(degree / {limits.HUB_BLOCK_EDGES}) AS blocks")
    hubs = stage(nodes.df.select("node", num_blocks).where("blocks > 1"))

    def add_salt(df: DataFrame, salt_sql: str) -> DataFrame:
        if not hubs.rows:
            return df
        with_block_counts = join_staged_table(df, hubs, ["node"], "left").fillna(
            1, ["blocks"]
        )
        return with_block_counts.select(*df.columns, expr(f"{salt_sql} AS block"))

    join_keys = ["node", "block"] if hubs.rows else ["node"]
    salted_edges = add_salt(edges, "pmod(xxhash64(target), blocks)")
    salted_edges = (
        salted_edges.repartition(*join_keys).sortWithinPartitions(*join_keys).persist()
    )
    all_salts_sql = "explode(sequence(0, blocks - 1))"
    try:
        yield lambda values: salted_edges.join(
            add_salt(values, all_salts_sql).hint("merge"), join_keys
        )
    finally:
        salted_edges.unpersist()
