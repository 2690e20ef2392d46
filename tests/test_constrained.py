import random
from collections import Counter
from fractions import Fraction
from unittest import mock

import pytest
from pyspark import StorageLevel

from basketweave import Baskets, limits, mine
from basketweave.operators.affinity import find_similar_items
from basketweave.operators.compression import greedy_cover
from basketweave.operators.constrained import mine_cohesive
from basketweave.operators.top_sets import mine_top_k
from basketweave.operators.valuable import mine_high_utility
from basketweave.sources.tables import create_literal_df
from basketweave.staging import written
from tests.helpers import (
    brute_force_supports,
    make_baskets,
    get_physical_plan,
    generate_basket_contents,
    collect_sorted_rows,
    subsets,
)


@pytest.mark.parametrize(
    "contents",
    [
        generate_basket_contents(seed=7),
        {"1": "abcde", "2": "abcde", "3": "uvwxyz"},
        {"1": "abcd", "2": "a"},
    ],
    ids=["varied", "ties", "fewer than asked"],
)
def test_top_k_matches_brute_force(spark, contents, either_limits):
    candidates = [
        entry for entry in brute_force_supports(contents).items() if len(entry[0]) >= 3
    ]
    expected = sorted(
        candidates, key=lambda entry: (-entry[1], len(entry[0]), entry[0])
    )[:25]
    top_k_df = mine_top_k(make_baskets(spark, contents), count=25, min_size=3)
    assert collect_sorted_rows(top_k_df) == [
        (rank, *entry) for rank, entry in enumerate(expected, start=1)
    ]


def test_top_k_finds_itemsets_of_less_frequent_items(spark):
    contents = {f"{i}": [f"hit {i % 9}", f"rare {i}", f"rarer {i}"] for i in range(90)}
    contents |= {
        "hits": [f"hit {i}" for i in range(9)],
        "x": "abcd",
        "y": "abcd",
        "z": "bcd",
    }
    top_k_df = mine_top_k(make_baskets(spark, contents), count=2, min_size=3)
    assert collect_sorted_rows(top_k_df) == [
        (1, ("b", "c", "d"), 3),
        (2, ("a", "b", "c"), 2),
    ]


def test_top_k_handles_wide_basket_without_enumerating_triples(spark):
    wide_basket = [f"{i:04}" for i in range(2000)]
    top_k_df = mine_top_k(
        make_baskets(spark, {"huge": wide_basket, "small": wide_basket[-3:]}),
        count=100,
        min_size=3,
    )
    ties = [((*wide_basket[:2], third_item), 1) for third_item in wide_basket[2:101]]
    assert [row[1:] for row in collect_sorted_rows(top_k_df)] == [
        (tuple(wide_basket[-3:]), 2),
        *ties,
    ]


def test_prunes_low_utility_items_in_high_utility_baskets(spark):
    # Each basket's utility far exceeds the threshold, but only because of an item unique to it.
    prices = {f"cheap {i}": 1 for i in range(40)} | {"dear": 500}
    rows = [
        (key, *item_and_price)
        for key in "12345"
        for item_and_price in (prices | {key: 10**6}).items()
    ]
    df = create_literal_df(spark, rows, "basket STRING, thing STRING, price BIGINT")
    baskets = Baskets.from_rows(df, ["basket"], "thing", value="price")
    assert collect_sorted_rows(mine_high_utility(baskets, 5, 5 * 540 + 1)) == []


def test_cohesive_itemsets_match_brute_force(spark, either_limits):
    contents = generate_basket_contents(seed=8, largest=12)
    supports = brute_force_supports(contents, 2)
    cohesion = {s: n / max(supports[item,] for item in s) for s, n in supports.items()}
    assert collect_sorted_rows(
        mine_cohesive(make_baskets(spark, contents), 2, Fraction(1, 4))
    ) == sorted(
        (s, n, cohesion[s])
        for s, n in supports.items()
        if len(s) > 1 and cohesion[s] >= 0.25
    )


def test_high_utility_itemsets_match_brute_force(spark, either_limits):
    rng = random.Random(9)
    contents = generate_basket_contents(seed=9)
    prices = {
        (key, item): rng.randint(1, 99) for key in contents for item in contents[key]
    }
    utilities = Counter()
    for key, items in contents.items():
        utilities.update(
            {s: sum(prices[key, item] for item in s) for s in subsets(items)}
        )

    rows = [(*cell, price) for cell, price in prices.items()]
    df = create_literal_df(spark, rows, "basket STRING, thing STRING, price BIGINT")
    baskets = Baskets.from_rows(df, ["basket"], "thing", value="price")
    assert collect_sorted_rows(mine_high_utility(baskets, 3, 700)) == sorted(
        (s, n, utilities[s])
        for s, n in brute_force_supports(contents, 3).items()
        if utilities[s] >= 700
    )


def make_unmaterialised_baskets(spark, rows):
    df = create_literal_df(spark, rows, "basket STRING, thing STRING, price BIGINT")
    return Baskets.from_rows(df, ["basket"], "thing", value="price", materialise=False)


def test_high_utility_pairs_are_grouped_without_shuffle(spark):
    baskets = make_unmaterialised_baskets(
        spark, [(k, item, 5) for k in "12" for item in "abc"]
    )
    plans = []

    def capture_plan_and_write(frontier_df):
        plans.append(get_physical_plan(frontier_df))
        return written(frontier_df)

    with mock.patch("basketweave.operators.valuable.written", capture_plan_and_write):
        assert collect_sorted_rows(mine_high_utility(baskets, 2, 30)) == [
            (("a", "b", "c"), 2, 30)
        ]
    downstream_plan, scan, _ = plans[0].partition("InMemoryTableScan")
    assert scan and "Exchange" not in downstream_plan
    assert baskets.narrow.storageLevel == StorageLevel.NONE


def test_high_utility_itemsets_with_nulls_ties_and_edge_case_ids(spark, either_limits):
    items = ["", "007", "7"]
    rows = [(key, item, 4) for key in ("1", "2", "3", None) for item in (*items, None)]
    rows += [("3", rare_item, 99) for rare_item in "xyz"]
    result_df = mine_high_utility(make_unmaterialised_baskets(spark, rows), 2, 12)
    assert collect_sorted_rows(result_df) == sorted(
        (s, 3, 12 * len(s)) for s in subsets(items)
    )


def test_high_utility_itemsets_are_empty_for_empty_input(spark):
    assert (
        collect_sorted_rows(
            mine_high_utility(make_unmaterialised_baskets(spark, []), 1, 1)
        )
        == []
    )


def test_similar_items_match_brute_force(spark, either_limits):
    contents = generate_basket_contents(seed=10, largest=14)
    supports = brute_force_supports(contents, sizes=[1])
    expected = sorted(
        (a, b)
        for (a, b), pair_support in brute_force_supports(contents, sizes=[2]).items()
        if min(supports[a,], supports[b,]) >= 15
        and 3 * pair_support >= supports[a,] + supports[b,] - pair_support
    )
    similar_df = find_similar_items(
        make_baskets(spark, contents), Fraction(1, 3), min_support=15
    )
    assert expected and collect_sorted_rows(similar_df, "item_a", "item_b") == expected


@pytest.mark.parametrize(
    "min_support, picks, widest",
    [(3, 6, 1024), (3, 4, 4), (12, 50, 1024)],
    ids=["full", "wide baskets", "stops early"],
)
def test_greedy_cover_matches_brute_force(
    spark, monkeypatch, min_support, picks, widest
):
    monkeypatch.setattr(limits, "WIDE_BASKET_ITEMS", widest)
    contents = generate_basket_contents(seed=11)
    candidates = {
        s: n
        for s, n in brute_force_supports(contents, min_support).items()
        if len(s) > 1
    }
    cells = {
        s: {
            (key, item)
            for key, items in contents.items()
            if set(s) <= set(items)
            for item in s
        }
        for s in candidates
    }
    covered, expected = set(), []
    for rank in range(1, picks + 1):
        best = min(candidates, key=lambda s: (-len(cells[s] - covered), len(s), s))
        if not cells[best] <= covered:
            expected.append((rank, best, candidates[best], len(cells[best] - covered)))
            covered |= cells[best]

    baskets = make_baskets(spark, contents)
    candidates_df = mine(baskets, min_support).where("size(items) > 1")
    assert collect_sorted_rows(greedy_cover(baskets, candidates_df, picks)) == expected
