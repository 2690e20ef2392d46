import random
from unittest import mock

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_intersect,
    col,
    expr,
    length,
    lit,
    size,
)

from basketweave import Measure, Share, frequent_pairs, limits, mine
from basketweave.operators.mining import Miner
from basketweave.operators.pairs import _wide_only_candidates, count_pairs
from basketweave.operators.supports import AggregationSpec, frequent_items
from tests.helpers import (
    SAMPLE_USER_BASKETS,
    EDGE_CASE_IDS,
    brute_force_supports,
    make_baskets,
    generate_basket_contents,
    collect_sorted_rows,
    subsets,
    collect_supports,
)


def test_sample_baskets_match_hand_computed_supports(spark):
    assert collect_supports(mine(make_baskets(spark, SAMPLE_USER_BASKETS), 3)) == {
        ("100",): 3,
        ("101",): 3,
        ("97",): 3,
        ("98",): 4,
        ("100", "101"): 3,
    }


@pytest.mark.parametrize("min_support, itemsets", [(0, 84), (2, 13), (6, 0)])
def test_extreme_thresholds(spark, min_support, itemsets):
    assert (
        mine(make_baskets(spark, SAMPLE_USER_BASKETS), min_support).count() == itemsets
    )


def test_matches_brute_force(spark, either_limits):
    contents = generate_basket_contents(seed=1, largest=10)
    assert collect_supports(
        mine(make_baskets(spark, contents), 3)
    ) == brute_force_supports(contents, 3)


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.lists(st.sampled_from(EDGE_CASE_IDS), max_size=7), min_size=5),
    st.integers(1, 3),
)
def test_matches_brute_force_on_generated_baskets(spark, item_lists, min_support):
    contents = {str(basket_id): items for basket_id, items in enumerate(item_lists)}
    itemsets = mine(make_baskets(spark, contents), min_support)
    assert collect_supports(itemsets) == brute_force_supports(contents, min_support)


def test_shuffled_tails_contain_only_ids_of_more_frequent_items(spark):
    baskets = make_baskets(
        spark, {"1": "abcdz", "2": "abcd", "3": "bcd", "4": "cd", "5": "d"}
    )
    items = frequent_items(baskets, 2)
    item_by_id = dict(collect_sorted_rows(items.df, "item_id", "item"))
    tails = collect_sorted_rows(
        Miner(AggregationSpec())._id_tails(baskets, items), "item_id", "tail"
    )
    decoded = sorted(
        "".join(item_by_id[item_id] for item_id in (head, *tail))
        for head, tail in tails
    )
    assert decoded == ["abcd"] * 2 + ["bcd"] * 3


def test_narrow_baskets_match_brute_force_without_broadcasts(spark, monkeypatch):
    monkeypatch.setattr(limits, "BROADCAST_BYTES", -1)
    contents = generate_basket_contents(seed=3, largest=12)
    assert collect_supports(
        mine(make_baskets(spark, contents), 3)
    ) == brute_force_supports(contents, 3)


def test_grouped_mining_filters_infrequent_items_before_counting_pairs(
    spark, monkeypatch
):
    monkeypatch.setattr(limits, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(limits, "WIDE_BASKET_ITEMS", 4)
    groups = {
        "p": ["abcx", "abcy", "az"],
        "q": ["ab", "ac"],
        "r": ["abc", "abc", "de", "dex"],
    }
    contents = {f"{g}{n}": items for g in groups for n, items in enumerate(groups[g])}
    baskets = make_baskets(spark, contents).labelled("shop", expr("left(basket, 1)"))
    with mock.patch(
        "basketweave.operators.mining.count_pairs", wraps=count_pairs
    ) as count_pairs_spy:
        actual = collect_sorted_rows(mine(baskets, 2, by=["shop"]))
    supports = {g: brute_force_supports(dict(enumerate(groups[g])), 2) for g in groups}
    assert actual == sorted(
        (g, *entry) for g in groups for entry in supports[g].items()
    )
    filtered_baskets = collect_sorted_rows(
        count_pairs_spy.call_args.args[0].narrow, "shop", "items"
    )
    assert ["".join(items) for _, items in filtered_baskets] == [
        "abc",
        "abc",
        *groups["r"],
    ]


def test_matches_fp_growth(spark):
    baskets = make_baskets(spark, generate_basket_contents(seed=2, count=200))
    fp_growth_df = FPGrowth(minSupport=6.5 / 200).fit(baskets.arrays()).freqItemsets
    expected_df = fp_growth_df.selectExpr(
        "sort_array(items) AS items", "freq AS support"
    )
    assert collect_supports(mine(baskets, 7)) == collect_supports(expected_df)


@pytest.mark.parametrize("max_size, finish_tail", [(1, 18), (2, 18), (3, 18), (3, 0)])
def test_max_size(spark, monkeypatch, max_size, finish_tail):
    monkeypatch.setattr(limits, "FINISH_TAIL_ITEMS", finish_tail)
    itemsets = mine(make_baskets(spark, SAMPLE_USER_BASKETS), 1, max_size=max_size)
    assert collect_supports(itemsets) == brute_force_supports(
        SAMPLE_USER_BASKETS, sizes=range(1, max_size + 1)
    )


def test_thresholds_and_measures_are_computed_per_group(spark, either_limits):
    contents = generate_basket_contents(seed=3, count=70)
    baskets = make_baskets(spark, contents).labelled("digits", length("basket"))
    latest = Measure("latest", col("basket"), F.max)
    itemsets = mine(
        baskets, Share(one_in=10, at_least=2), by=["digits"], measures=[latest]
    )

    expected = []
    for digits, min_support in ((1, 2), (2, 6)):
        group = {key: items for key, items in contents.items() if len(key) == digits}
        for itemset, support in sorted(
            brute_force_supports(group, min_support).items()
        ):
            matching_keys = [
                key for key, items in group.items() if set(itemset) <= set(items)
            ]
            expected.append((digits, itemset, support, max(matching_keys)))
    assert collect_sorted_rows(itemsets) == expected


def test_keep_predicate_prunes_every_level(spark, either_limits):
    contents = generate_basket_contents(seed=4)
    excludes_pair = ~(array_contains("items", "") & array_contains("items", " a"))
    expected = {
        s: n
        for s, n in brute_force_supports(contents, 2).items()
        if not {"", " a"} <= set(s)
    }
    assert (
        collect_supports(mine(make_baskets(spark, contents), 2, keep=excludes_pair))
        == expected
    )


@pytest.mark.parametrize("max_size", [2, None])
def test_branch_length_does_not_exceed_limit(spark, monkeypatch, max_size):
    monkeypatch.setattr(limits, "BRANCH_ITEMS", 2)
    original_descend, max_lengths = Miner._descend, []

    def record_length_and_descend(miner, trim, branches, level):
        max_lengths.append(branches.metrics["longest"] or 0)
        return original_descend(miner, trim, branches, level)

    monkeypatch.setattr(Miner, "_descend", record_length_and_descend)
    contents = {"1": "abcde", "2": "abcde", "3": "bcdf", "4": "cef", "5": "df"}
    itemsets = mine(make_baskets(spark, contents), 2, max_size=max_size)
    assert collect_supports(itemsets) == brute_force_supports(
        contents, 2, sizes=range(1, (max_size or 5) + 1)
    )
    assert max(max_lengths) == 2


def test_separately_mined_items_respect_groups_measures_and_predicates(
    spark, tight_limits, monkeypatch
):
    monkeypatch.setattr(limits, "BRANCH_ITEMS", 3)
    contents = {
        "1": "abcde",
        "2": "abcde",
        "3": "abc",
        "4": "bcde",
        "5": "de",
        "10": "ab",
    }
    baskets = make_baskets(spark, contents).labelled("digits", length("basket"))
    latest = Measure("latest", col("basket"), F.max)
    excludes_triple = size(array_intersect("items", lit(list("abd")))) < 3
    itemsets = mine(baskets, 2, by=["digits"], measures=[latest], keep=excludes_triple)

    del contents["10"]
    assert collect_sorted_rows(itemsets) == [
        (
            1,
            itemset,
            support,
            max(key for key in contents if set(itemset) <= set(contents[key])),
        )
        for itemset, support in sorted(brute_force_supports(contents, 2).items())
        if not set("abd") <= set(itemset)
    ]


def test_frequent_pairs_include_item_supports(spark, either_limits):
    contents = generate_basket_contents(seed=5, largest=12)
    item_supports = brute_force_supports(contents, sizes=[1])
    assert collect_sorted_rows(
        frequent_pairs(make_baskets(spark, contents), 4)
    ) == sorted(
        (a, b, support, item_supports[a,], item_supports[b,])
        for (a, b), support in brute_force_supports(contents, 4, sizes=[2]).items()
    )


def test_wide_baskets_are_counted_without_enumerating_pairs(spark):
    # Enumerating the pairs of the two wide baskets would produce 900 million rows.
    all_items = [str(item_id) for item_id in range(30_000)]
    contents = {"huge": all_items, "also huge": all_items, "small": ["1", "2", "3"]}
    contents |= {f"alone {item}": [item] for item in all_items}
    itemsets = mine(make_baskets(spark, contents), 3).where("size(items) > 1")
    assert collect_supports(itemsets) == dict.fromkeys(subsets("123", sizes=[2, 3]), 3)


def test_wide_basket_candidates_are_a_small_fraction_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(limits, "WIDE_BASKET_ITEMS", 4)
    rng = random.Random(8)
    baskets_by_user = {f"user {n}": rng.sample(range(100), 6) for n in range(3000)}
    baskets_by_user["friend"] = baskets_by_user["user 7"]
    contents = {
        str(n): [user for user in baskets_by_user if n in baskets_by_user[user]]
        for n in range(100)
    }
    baskets = make_baskets(spark, contents)
    assert collect_sorted_rows(frequent_pairs(baskets, 6), "item_a", "item_b") == [
        ("friend", "user 7")
    ]
    total_pairs = sum(len(users) * (len(users) - 1) // 2 for users in contents.values())
    assert (
        _wide_only_candidates(baskets, frequent_items(baskets, 6), []).count()
        < total_pairs / 100
    )
