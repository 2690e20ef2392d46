"""Check that estimates stay within their stated error bounds of the exact counts."""

import math
import random
from collections import Counter
from unittest import mock

import pytest

from basketweave import Share, limits, mine
from basketweave.operators import approximate, significance
from basketweave.operators.significance import randomise_baskets, find_significant_sets
from basketweave.plans import estimates, lists, streams
from basketweave.plans.inputs import load_customer_day_baskets
from basketweave.sources.tables import create_literal_df
from tests.helpers import (
    connect_duckdb,
    make_baskets,
    generate_basket_contents,
    collect_sorted_rows,
    subsets,
)

# Basket n contains each of these numbers that divides n, so itemset supports are known exactly.
DIVISORS = [2, 3, 5, 7, 11, 13]
BASKET_COUNT = 300_000


def make_divisor_df(spark):
    ids_df = spark.range(1, BASKET_COUNT + 1)
    pairs_df = ids_df.selectExpr("id", f"explode(array{tuple(DIVISORS)}) AS divisor")
    return pairs_df.where("id % divisor = 0").selectExpr(
        "id", "string(divisor) AS divisor"
    )


def compute_divisor_supports():
    return {
        s: BASKET_COUNT // math.prod(map(int, s)) for s in subsets(map(str, DIVISORS))
    }


def test_sampling_separates_frequent_and_infrequent_itemsets_within_tolerance(spark):
    share = Share(one_in=40)
    threshold = share.of(
        sum(any(n % d == 0 for d in DIVISORS) for n in range(1, BASKET_COUNT + 1))
    )
    estimated = dict(
        collect_sorted_rows(
            approximate.mine_sample(make_divisor_df(spark), ["id"], "divisor", share)
        )
    )

    exact = compute_divisor_supports()
    assert all(
        s in estimated for s, support in exact.items() if support >= 1.25 * threshold
    )
    assert all(exact[s] >= 0.75 * threshold for s in estimated)
    assert all(
        0 < abs(estimate / exact[s] - 1) < 0.15 for s, estimate in estimated.items()
    )


def test_sampled_itemsets_are_exact_for_small_input(spark, data_dir):
    exact_df = mine(
        load_customer_day_baskets(spark, data_dir), Share(one_in=200, at_least=5)
    )
    assert collect_sorted_rows(estimates.sampled_itemsets(spark, data_dir)) == sorted(
        (",".join(items), len(items), support)
        for items, support in collect_sorted_rows(exact_df)
    )


def test_saturated_sketches_have_bounded_size_and_estimate_intersections(spark):
    sketches_df = approximate.build_basket_sketches(
        make_divisor_df(spark), ["id"], "divisor"
    ).checkpoint()
    assert max(len(row.sketch) for row in sketches_df.collect()) < 140_000

    exact = compute_divisor_supports()
    itemsets_df = create_literal_df(
        spark, [(s,) for s in [*exact, ("2", "x")]], "items ARRAY<STRING>"
    )
    estimated = dict(
        collect_sorted_rows(approximate.estimate_supports(sketches_df, itemsets_df))
    )
    assert estimated["2", "x"] == 0
    for itemset, support in exact.items():
        max_item_support = max(exact[item,] for item in itemset)
        tolerance = 1 + 0.05 * math.sqrt(max_item_support * (support + 1))
        assert abs(estimated[itemset] - support) <= tolerance


def test_watchlist_estimates_are_exact_below_sketch_capacity(spark, data_dir):
    exact = connect_duckdb(data_dir).sql(lists.WATCHLIST_SUPPORTS_SQL).fetchall()
    estimated_df = estimates.watchlist_support_estimates(spark, data_dir)
    assert collect_sorted_rows(estimated_df.where("estimated_support != 0")) == sorted(
        (set_id, size, support) for set_id, _, size, support, _ in exact
    )


def test_reach_is_within_five_percent(spark, data_dir):
    statement = """
        SELECT product_id, coalesce(month, 'all'), count(DISTINCT (sold_on, customer_id)),
               count(DISTINCT customer_id)
        FROM (SELECT *, strftime(sold_on, '%Y-%m') AS month FROM purchases)
        WHERE sold_on IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL
        GROUP BY product_id, ROLLUP (month)
    """
    exact = sorted(connect_duckdb(data_dir).sql(statement).fetchall())
    estimated = collect_sorted_rows(estimates.approx_item_reach(spark, data_dir))
    for estimated_row, exact_row in zip(estimated, exact, strict=True):
        assert estimated_row[:2] == exact_row[:2]
        assert estimated_row[2:] == pytest.approx(exact_row[2:], rel=0.05, abs=2)


def test_visit_stream_heavy_hitters_are_within_error_bounds(spark, data_dir):
    statement = "SELECT business_id, count(*) FROM visits WHERE business_id IS NOT NULL GROUP BY 1"
    exact = Counter(dict(connect_duckdb(data_dir).sql(statement).fetchall()))
    estimated = dict(
        collect_sorted_rows(streams.stream_heavy_businesses(spark, data_dir))
    )
    total = exact.total()
    assert all(
        business_id in estimated
        for business_id, count in exact.items()
        if count >= 0.005 * total
    )
    assert all(exact[business_id] >= 0.004 * total for business_id in estimated)
    assert all(
        abs(count - exact[business_id]) <= 0.001 * total
        for business_id, count in estimated.items()
    )


def test_randomisation_preserves_basket_sizes_and_item_counts(spark, monkeypatch):
    monkeypatch.setattr(limits, "WIDE_BASKET_ITEMS", 6)
    contents = generate_basket_contents(seed=21, count=301)
    copies = randomise_baskets(make_baskets(spark, contents), copies=2, trades=4)
    rows = collect_sorted_rows(copies.arrays(), "copy", "basket", "items")
    first, second = (
        {key: items for c, key, items in rows if c == copy_id} for copy_id in (1, 2)
    )
    assert first != second
    for randomised in (first, second):
        assert all(
            len(set(randomised[key])) == len(items) for key, items in contents.items()
        )
        assert Counter(sum(randomised.values(), ())) == Counter(
            sum(contents.values(), [])
        )
        assert sum(list(randomised[key]) != contents[key] for key in contents) > 200
        assert any(
            list(randomised[key]) != items
            for key, items in contents.items()
            if len(items) > 6
        )

    monkeypatch.setattr(limits, "WIDE_BASKET_ITEMS", 1024)
    narrow_copies = randomise_baskets(make_baskets(spark, contents), copies=2, trades=4)
    assert (
        collect_sorted_rows(narrow_copies.arrays(), "copy", "basket", "items") == rows
    )


def test_encoding_frequent_items_does_not_change_randomisation(spark, monkeypatch):
    baskets = make_baskets(
        spark, generate_basket_contents(seed=22) | {"odd": ["a,b", "a"]}
    )

    def collect_unencoded_items_and_result():
        with mock.patch.object(
            significance, "_couples", wraps=significance._couples
        ) as pairing_spy:
            copies = randomise_baskets(baskets, copies=1, trades=2)
        pairing_input = collect_sorted_rows(pairing_spy.call_args.args[0], "items")
        return {
            item for (items,) in pairing_input for item in items
        }, collect_sorted_rows(copies.arrays())

    unencoded_items, result_with_encoding = collect_unencoded_items_and_result()
    assert unencoded_items == {"a,b"}
    monkeypatch.setattr(significance, "_CODED_ITEMS", 0)
    unencoded_items, result_without_encoding = collect_unencoded_items_and_result()
    assert "a" in unencoded_items and result_without_encoding == result_with_encoding


def test_itemset_injected_only_into_wide_baskets_is_significant(spark, monkeypatch):
    monkeypatch.setattr(limits, "WIDE_BASKET_ITEMS", 8)
    contents = {
        str(n): [f"{n}.{i}" for i in range(2 if n % 3 else 10)] for n in range(900)
    }
    contents |= {str(n): [*contents[str(n)], "x", "y"] for n in range(0, 180, 3)}
    baskets = make_baskets(spark, contents)
    significant_df = find_significant_sets(baskets, mine(baskets, 40), trades=4)
    assert collect_sorted_rows(significant_df, "items", "support") == [(("x", "y"), 60)]


def test_injected_itemset_is_significant_but_chance_cooccurrences_are_not(spark):
    rng = random.Random(22)
    contents = {
        str(basket_id): rng.sample("abcdefgh", 2)
        + (list("xy") if basket_id < 90 else [])
        for basket_id in range(1500)
    }
    for items in contents.values():
        items += [f"rare {rng.randrange(5000)}" for _ in range(5 - len(items))]
    baskets = make_baskets(spark, contents)
    frequent_df = mine(baskets, 40)
    assert frequent_df.where("size(items) = 2").count() > 20
    assert collect_sorted_rows(
        find_significant_sets(baskets, frequent_df), "items", "support"
    ) == [(("x", "y"), 90)]
