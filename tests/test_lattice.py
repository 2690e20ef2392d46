import pytest

from basketweave.operators.lattice import (
    generate_candidates,
    mine_next_level,
    prune_candidates,
)
from basketweave.sources.tables import create_literal_df
from tests.helpers import make_baskets, collect_sorted_rows


def level(spark, itemsets_text):
    return create_literal_df(
        spark,
        [(list(itemset),) for itemset in itemsets_text.split()],
        "items ARRAY<STRING>",
    )


def format_itemsets(itemsets):
    return " ".join(
        "".join(items) for (items,) in collect_sorted_rows(itemsets, "items")
    )


@pytest.mark.parametrize(
    "frequent, formed, kept",
    [
        ("a b c d", "ab ac ad bc bd cd", "ab ac ad bc bd cd"),
        ("ab ac bc bd", "abc abd bcd", "abc"),
        ("ab cd", "", ""),
    ],
)
def test_candidates_are_generated_and_pruned(
    spark, either_limits, frequent, formed, kept
):
    frequent = level(spark, frequent)
    candidates = generate_candidates(frequent)
    assert format_itemsets(candidates) == formed
    assert format_itemsets(candidates.where("survives")) == kept
    assert format_itemsets(prune_candidates(candidates, frequent)) == kept


def test_unpruned_candidate_absent_from_baskets_has_zero_support(spark):
    baskets = make_baskets(spark, {"1": "ab", "2": "ac", "3": "bc", "4": "bd"})
    assert collect_sorted_rows(
        mine_next_level(baskets, level(spark, "ab ac bc bd"), 1)
    ) == [
        (("a", "b", "c"), True, 0, False),
        (("a", "b", "d"), False, None, False),
        (("b", "c", "d"), False, None, False),
    ]
