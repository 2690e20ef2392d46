import pytest

from basketweave import Baskets, Share
from basketweave.operators.compression import merge_baskets
from basketweave.operators.profiles import size_profile
from basketweave.sources.tables import create_literal_df
from tests.helpers import SAMPLE_USER_BASKETS, make_baskets, collect_sorted_rows


def test_basket_items_are_deduplicated_and_sorted_lexicographically(
    spark, either_limits
):
    baskets = make_baskets(spark, SAMPLE_USER_BASKETS)
    expected = [
        (user, tuple(sorted(set(items)))) for user, items in SAMPLE_USER_BASKETS.items()
    ]
    assert baskets.count == 5
    assert collect_sorted_rows(baskets.arrays()) == expected
    assert collect_sorted_rows(baskets.sizes()) == [
        (user, len(items)) for user, items in expected
    ]
    assert collect_sorted_rows(baskets.cells()) == [
        (user, item) for user, items in expected for item in items
    ]


def test_only_baskets_with_many_distinct_items_are_wide(spark, tight_limits):
    baskets = make_baskets(spark, {"many": list("abcdef"), "repeats": ["a", "b"] * 50})
    assert collect_sorted_rows(baskets.narrow) == [("repeats", ("a", "b"))]
    assert collect_sorted_rows(baskets.wide) == [("many", item) for item in "abcdef"]


def test_baskets_from_arrays(spark, tight_limits):
    rows = [(1, [98, 100, None, 98]), (2, [5, 4, 3, 2, 1]), (3, []), (4, None)]
    df = create_literal_df(spark, rows, "id INT, ids ARRAY<INT>")
    baskets = Baskets.from_arrays(df, ["id"], "ids")
    assert baskets.count == 2
    assert collect_sorted_rows(baskets.narrow) == [(1, ("100", "98"))]
    assert collect_sorted_rows(baskets.wide) == [(2, item) for item in "12345"]


def test_size_filter_is_strict_and_counts_distinct_items(spark, either_limits):
    baskets = make_baskets(spark, SAMPLE_USER_BASKETS)
    counts = {size: baskets.larger_than(size).count for size in (0, 2.5, 3, 4, 6)}
    assert counts == {0: 5, 2.5: 4, 3: 3, 4: 1, 6: 0}


def test_size_profile(spark, either_limits):
    profile_df = size_profile(make_baskets(spark, SAMPLE_USER_BASKETS))
    assert collect_sorted_rows(profile_df) == [
        (2, 1, 4, 8),
        (3, 1, 3, 8),
        (4, 2, 1, 6),
        (6, 1, 0, 0),
    ]


def test_baskets_merge_after_dropping_infrequent_items(spark, either_limits):
    baskets = make_baskets(spark, {"1": "abvwx", "2": "aby", "3": "a", "4": "z"})
    assert collect_sorted_rows(merge_baskets(baskets, 2)) == [
        (("a",), 1),
        (("a", "b"), 2),
    ]


def test_numeric_items_are_cast_to_strings(spark):
    df = create_literal_df(spark, [(1, 98), (1, 100)], "order_id INT, part INT")
    assert collect_sorted_rows(
        Baskets.from_rows(df, ["order_id"], "part").arrays()
    ) == [(1, ("100", "98"))]


def test_rejects_reserved_column_name_as_key(spark):
    with pytest.raises(ValueError, match="support"):
        Baskets.from_rows(
            spark.range(1).selectExpr("id AS support", "id"), ["support"], "id"
        )


def test_share_rounds_up_and_applies_minimum():
    share = Share(one_in=500, at_least=5)
    assert [share.of(basket_count) for basket_count in (0, 2500, 2501)] == [5, 5, 6]
    assert share.of(10**18 + 1) == 2 * 10**15 + 1
