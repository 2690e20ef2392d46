from basketweave import limits, mine_closed, mine_maximal
from tests.helpers import (
    brute_force_supports,
    make_baskets,
    generate_basket_contents,
    collect_supports,
)

FORTY_ITEMS = tuple(f"{i:02d}" for i in range(40))


def generate_baskets_with_cooccurring_items():
    """Generate random baskets, some with four extra items that always co-occur."""
    contents = generate_basket_contents(seed=6, count=40, largest=6)
    return {
        key: items + list("wxyz") * (int(key) % 4 == 0)
        for key, items in contents.items()
    }


def test_closed_itemsets_match_brute_force(spark, either_limits):
    frequent = brute_force_supports(generate_baskets_with_cooccurring_items(), 3)
    expected = {
        itemset: support
        for itemset, support in frequent.items()
        if not any(
            n == support and set(itemset) < set(other) for other, n in frequent.items()
        )
    }
    assert (
        collect_supports(
            mine_closed(
                make_baskets(spark, generate_baskets_with_cooccurring_items()), 3
            )
        )
        == expected
    )


def test_maximal_itemsets_match_brute_force(spark, either_limits):
    frequent = brute_force_supports(generate_baskets_with_cooccurring_items(), 3)
    expected = {
        s: n for s, n in frequent.items() if not any(set(s) < set(t) for t in frequent)
    }
    assert (
        collect_supports(
            mine_maximal(
                make_baskets(spark, generate_baskets_with_cooccurring_items()), 3
            )
        )
        == expected
    )


def test_finds_large_closed_itemset_without_enumerating_subsets(spark):
    contents = {
        "1": FORTY_ITEMS,
        "2": FORTY_ITEMS,
        "3": FORTY_ITEMS,
        "4": FORTY_ITEMS[:25],
    }
    assert collect_supports(mine_closed(make_baskets(spark, contents), 3)) == {
        FORTY_ITEMS: 3,
        FORTY_ITEMS[:25]: 4,
    }


def test_finds_closed_itemsets_across_search_branches(spark, monkeypatch):
    monkeypatch.setattr(limits, "BRANCH_ITEMS", 2)
    contents = {
        "1": "abwxyz",
        "2": "abwxyz",
        "3": "ab",
        "4": "wxyz",
        "5": "wxyz",
        "6": "yz",
    }
    expected = {"abwxyz": 2, "ab": 3, "wxyz": 4, "yz": 5}
    actual = collect_supports(mine_closed(make_baskets(spark, contents), 2))
    assert {"".join(items): support for items, support in actual.items()} == expected


def test_finds_large_maximal_itemset_when_all_subsets_are_closed(spark):
    contents = {
        f"without {excluded}": [item for item in FORTY_ITEMS if item != excluded]
        for excluded in FORTY_ITEMS
    }
    contents |= {"1": FORTY_ITEMS, "2": FORTY_ITEMS, "3": FORTY_ITEMS}
    assert collect_supports(mine_maximal(make_baskets(spark, contents), 3)) == {
        FORTY_ITEMS: 3
    }
