from pyspark.sql.functions import explode, length, lit

from basketweave import Baskets, as_itemsets, containing, count_supports, limits, mine
from basketweave.operators.containment import ItemsetIndex
from basketweave.sources.tables import create_literal_df
from tests.helpers import (
    EDGE_CASE_IDS,
    make_baskets,
    generate_basket_contents,
    collect_sorted_rows,
    collect_supports,
)


def make_itemsets_df(spark, item_lists):
    df = create_literal_df(spark, [(ids,) for ids in item_lists], "ids ARRAY<STRING>")
    return as_itemsets(df, "ids")


def test_arrays_are_normalised_to_canonical_itemsets(spark):
    item_lists = [["98", "100", None, "98"], [""], [], [None], None]
    assert collect_sorted_rows(make_itemsets_df(spark, item_lists)) == [
        (("",),),
        (("100", "98"),),
    ]


def test_containment_join_matches_brute_force(spark, either_limits):
    contents = generate_basket_contents(seed=12) | {
        "all": EDGE_CASE_IDS,
        "all but the commonest": EDGE_CASE_IDS[1:],
    }
    item_lists = [
        *generate_basket_contents(seed=13, largest=4).values(),
        EDGE_CASE_IDS,
        ["a", "unknown"],
    ]
    matches_df = containing(
        make_baskets(spark, contents), make_itemsets_df(spark, item_lists)
    )
    assert collect_sorted_rows(matches_df) == sorted(
        {
            (key, tuple(sorted(ids)))
            for key, items in contents.items()
            for ids in item_lists
            if set(ids) <= set(items)
        }
    )


def test_shuffled_baskets_are_pruned_to_matchable_item_codes(spark, monkeypatch):
    monkeypatch.setattr(limits, "BROADCAST_BYTES", -1)
    baskets = make_baskets(spark, {"1": "abcdxyz", "2": "bcd", "3": "cd", "4": "dx"})
    index = ItemsetIndex(
        make_itemsets_df(spark, [list("abd"), list("cd"), list("c")]), baskets
    )
    suffixes = collect_sorted_rows(
        index._coded.tails(baskets), "basket", "_first", "_tail"
    )
    assert suffixes == [
        ("1", 1, (2, 3, 4)),
        ("1", 3, (4,)),
        ("2", 3, (4,)),
        ("3", 3, (4,)),
    ]
    assert collect_supports(index.supports(baskets)) == {
        tuple("abd"): 1,
        tuple("cd"): 3,
        ("c",): 3,
    }


def test_containment_join_includes_item_values(spark, either_limits):
    rows = [
        (size, item, size * n)
        for size in (3, 5)
        for n, item in enumerate("cbade"[:size], 1)
    ]
    df = create_literal_df(spark, rows, "basket INT, thing STRING, paid INT")
    baskets = Baskets.from_rows(df, ["basket"], "thing", value="paid")
    matches_df = containing(baskets, make_itemsets_df(spark, [list("ca")]))
    assert collect_sorted_rows(matches_df, "basket", "values") == [
        (3, (9, 3)),
        (5, (15, 5)),
    ]


def test_zero_support_itemsets_are_returned_only_with_keep_absent(spark):
    baskets = make_baskets(spark, {"1": "ab", "2": "abc", "3": "d"})
    itemsets_df = make_itemsets_df(spark, [["a", "b"], ["b", "a"], ["a", "d"], ["z"]])
    assert collect_supports(count_supports(baskets, itemsets_df)) == {("a", "b"): 2}
    supports_df = count_supports(baskets, itemsets_df, keep_absent=True)
    assert collect_supports(supports_df) == {("a", "b"): 2, ("a", "d"): 0, ("z",): 0}


def test_count_supports_with_many_flag_matches_brute_force(spark, either_limits):
    contents = generate_basket_contents(seed=14) | {"all": EDGE_CASE_IDS}
    item_lists = [
        *generate_basket_contents(seed=15, largest=5).values(),
        EDGE_CASE_IDS,
        ["a", "", "unknown"],
        ["?"],
    ]
    baskets = make_baskets(spark, contents).labelled("digits", length("basket"))
    itemsets_df = make_itemsets_df(spark, item_lists * 2).withColumn(
        "digits", explode(lit([2, 3]))
    )
    supports_df = count_supports(
        baskets, itemsets_df, by=["digits"], keep_absent=True, many=True
    )

    def compute_support(ids, key_length):
        return sum(
            set(ids) <= set(items)
            for key, items in contents.items()
            if len(key) == key_length
        )

    expected = {
        (n, tuple(sorted(ids)), compute_support(ids, n))
        for ids in item_lists
        for n in (2, 3)
    }
    assert collect_sorted_rows(supports_df, "digits", "items", "support") == sorted(
        expected
    )


def test_mined_itemsets_can_be_recounted_in_other_baskets(spark):
    itemsets_df = mine(make_baskets(spark, {"1": "ab", "2": "ab"}), 2)
    supports_df = count_supports(
        make_baskets(spark, {"3": "abc", "4": "b"}), itemsets_df
    )
    assert collect_sorted_rows(supports_df) == [
        (("a",), 1),
        (("a", "b"), 1),
        (("b",), 2),
    ]


def test_supports_are_counted_per_group(spark, either_limits):
    baskets = make_baskets(spark, {"1": "abcde", "2": "ab", "10": "abcde"})
    baskets = baskets.labelled("digits", length("basket"))
    itemsets_df = make_itemsets_df(spark, [["a", "b"]]).withColumn(
        "digits", explode(lit([1, 2, 3]))
    )
    supports_df = count_supports(baskets, itemsets_df, by=["digits"])
    assert collect_sorted_rows(supports_df, "digits", "support") == [(1, 2), (2, 1)]
