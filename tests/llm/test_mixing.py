import random
from collections import Counter
from fractions import Fraction

import pytest

from basketweave.llm.apportion import allocate_sainte_lague
from basketweave.llm.mixing import MixConfig, assign_cyclic_weights, mix, plan_mix
from basketweave.sources.tables import create_literal_df
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import (
    collect_by_id,
    generate_words,
    untouched,
    add_conflicting_columns,
)

DOCUMENTS = "doc_id LONG, text STRING, source STRING"
WEIGHTS = "source STRING, weight DOUBLE"


def brute_force_apportion(votes, total_seats):
    seats = {party: 0 for party in sorted(votes) if votes[party]}
    for _ in range(total_seats):
        seats[
            max(seats, key=lambda party: Fraction(votes[party], 2 * seats[party] + 1))
        ] += 1
    return seats


def brute_force_targets(sizes, weights, word_budget):
    capped_sources = set()
    while True:
        remaining = word_budget - sum(2 * sizes[source] for source in capped_sources)
        scale = remaining / sum(
            weight for source, weight in weights.items() if source not in capped_sources
        )
        sources_over_cap = {
            source for source in sizes if weights[source] * scale > 2 * sizes[source]
        }
        if sources_over_cap == capped_sources:
            return {
                source: min(2 * sizes[source], weights[source] * scale)
                for source in sizes
            }
        capped_sources = sources_over_cap


def test_sainte_lague_allocation_matches_brute_force(spark):
    rng, rows, expected = random.Random(5), [], []
    for contest in range(40):
        votes = {
            party: rng.choice([0, 1, 3, 9, 10, 5000]) for party in range(contest)
        } | {-1: 3}
        total_seats = rng.choice([0, 1, 7, 40, 300])
        rows += [(contest, party, count, total_seats) for party, count in votes.items()]
        expected += [
            (contest, *allocation)
            for allocation in brute_force_apportion(votes, total_seats).items()
        ]
    parties_df = create_literal_df(
        spark, rows, "contest INT, party INT, votes LONG, house LONG"
    )
    assert collect_sorted_rows(allocate_sainte_lague(parties_df)) == expected


def test_plan_meets_source_targets_regardless_of_partitioning(spark):
    rng = random.Random(6)
    doc_counts = {
        "B": 150,
        "a": 3,
        "b": 40,
        "blank": 2,
        "\uff4e": 25,
        "\U0001f35c": 60,
        None: 30,
    }
    weights = dict(zip(doc_counts, [3, 1, 2] * 3, strict=False))
    rows = [
        (
            i,
            (
                None
                if source == "blank"
                else " ".join(generate_words(i, rng.randrange(90)))
            ),
            source,
        )
        for i, source in enumerate(Counter(doc_counts).elements())
    ]
    rows.append((-1, " ".join(generate_words(0, 3000)), "B"))
    docs_df = add_conflicting_columns(create_literal_df(spark, rows, DOCUMENTS))
    config = MixConfig(volume=1.5, block_words=8, shard_documents=40)
    weights_df = assign_cyclic_weights(docs_df, (3, 1, 2))
    assert dict(weights_df.collect()) == weights

    plan = collect_by_id(plan_mix(docs_df, weights_df, config))
    assert plan == collect_by_id(plan_mix(docs_df.repartition(5), weights_df, config))
    source_sizes, sampled_sizes = Counter(), Counter()
    for doc_id, text, source in rows:
        row = plan[doc_id]
        assert row["size"] == len((text or "").split())
        sample_counts = Counter(
            i for span in row["takes"] for i in range(span["start"], span["stop"])
        )
        assert (
            sample_counts.total() == row["taken"]
            and max(sample_counts.values(), default=0) <= 2
        )
        assert set(sample_counts) <= set(range(row["size"])) and untouched(
            row, replaced=["size", "shard"]
        )
        source_sizes[source] += row["size"]
        sampled_sizes[source] += row["taken"]
    targets = brute_force_targets(source_sizes, weights, 1.5 * source_sizes.total())
    for row in plan.values():
        assert row["source_size"] == source_sizes[row["source"]]
        assert row["target"] == pytest.approx(targets[row["source"]])
    assert all(
        abs(sampled_sizes[source] - target) <= 16 for source, target in targets.items()
    )
    assert len({row["shard"] for row in plan.values() if row["source"] == "B"}) == 4


@pytest.mark.parametrize("whole_documents", [False, True])
def test_mix_returns_sampled_words(spark, whole_documents):
    rows = [(i, " ".join(generate_words(i, 10)), "a") for i in range(18)]
    rows += [
        rows[0],
        (None, " ".join(generate_words(99, 10)), "a"),
        (50, "x " * 200, "unweighted"),
    ]
    docs_df = add_conflicting_columns(create_literal_df(spark, rows, DOCUMENTS))
    weights_df = create_literal_df(
        spark, [("a", 0.1), ("a", None), ("absent", 5.0)], WEIGHTS
    )
    mixed_df = mix(
        docs_df,
        weights_df,
        MixConfig(volume=0.63, block_words=7, whole_documents=whole_documents),
    )
    assert mixed_df.columns == docs_df.columns
    mixed_rows = mixed_df.collect()
    assert all(row.source == "a" and untouched(row) for row in mixed_rows)
    n_words = sum(len(row.text.split()) for row in mixed_rows)
    originals = {i: t for i, t, _ in rows}
    if whole_documents:
        assert n_words in (250, 260) and all(
            row.text == originals[row.doc_id] for row in mixed_rows
        )
    else:
        assert n_words == 252 and all(
            row.text in originals[row.doc_id] for row in mixed_rows
        )


def test_empty_input(spark):
    docs_df = create_literal_df(spark, [], DOCUMENTS)
    assert (
        plan_mix(docs_df, assign_cyclic_weights(docs_df, [1]), MixConfig()).collect()
        == []
    )
