import random
from collections import Counter
from unittest import mock

from basketweave.jobs.audit import audit_reports
from basketweave.operators.containment import ItemsetIndex
from basketweave.operators.identifying import find_identifying_sets
from basketweave.operators.zoning import assign_zones
from basketweave.plans.inputs import load_customer_day_baskets
from basketweave.plans.learning import picking_zones
from tests.helpers import (
    SAMPLE_USER_BASKETS,
    EDGE_CASE_IDS,
    make_baskets,
    collect_sorted_rows,
    subsets,
)


def test_audit_recounts_supports_and_rejects_malformed_lines(spark, tmp_path):
    # A synthetic report with console output and manually written lines.
    lines = [
        "('97')",
        "Candidates:",
        "('99'),('98'),('100')",
        "",
        "('101', \"100\", '1\\01')",
    ]
    lines += [
        "Frequent Itemsets:",
        "('100'),('it's\\'),('99', '97')",
        "('103'), ('105')",
        "Done",
    ]
    (tmp_path / "old.txt").write_text("\n".join(lines))
    baskets = make_baskets(spark, SAMPLE_USER_BASKETS)
    audit_df = audit_reports(baskets, 3, f"{tmp_path}/old.txt", f"{tmp_path}/out")
    assert collect_sorted_rows(audit_df.drop("file_name")) == [
        (("100", "101"), 3, "now_frequent"),
        (("97", "99"), 2, "no_longer_frequent"),
        (("98",), 4, "now_frequent"),
        (("it's\\",), 0, "no_longer_frequent"),
    ]
    rejects = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/out/rejects"), "line_no", "reason"
    )
    assert rejects == [(1, "no_heading"), (8, "bad_sets"), (9, "bad_sets")]


def test_audit_deduplicates_equivalent_itemsets_per_file(
    spark, tmp_path, either_limits
):
    # Synthetic reports with duplicate, unsorted, empty and unknown IDs.
    reports = {
        "one": "Candidates:\n('a', 'b'),('b', 'a'),('a', 'b'),(''),('', ''),('c')",
        "two": "Candidates:\n('a', 'b')\nFrequent Itemsets:\n('b', 'a'),('a', 'z'),('c', 'a')",
        "empty": "",
    }
    (tmp_path / "in").mkdir()
    for name, text in reports.items():
        (tmp_path / "in" / name).write_text(text)
    baskets = make_baskets(spark, {"1": ["", *"abcd"], "2": ["", *"aab"], "3": "c"})
    audit_df = audit_reports(baskets, 2, f"{tmp_path}/in", f"{tmp_path}/out")
    assert [
        (name.rpartition("/")[2], *rest)
        for name, *rest in collect_sorted_rows(audit_df)
    ] == [
        ("one", ("",), 2, "now_frequent"),
        ("one", ("a", "b"), 2, "now_frequent"),
        ("one", ("c",), 2, "now_frequent"),
        ("two", ("a", "c"), 1, "no_longer_frequent"),
        ("two", ("a", "z"), 0, "no_longer_frequent"),
    ]


def test_identifying_sets_match_brute_force(spark, scalable_steps, either_limits):
    rng = random.Random(3)
    contents = {str(n): rng.sample(EDGE_CASE_IDS, rng.randint(1, 6)) for n in range(25)}
    contents |= {
        "alone": ["a", "only"],
        "twin": "pqrst",
        "other twin": "pqrst",
        "all": "xyz",
    }
    contents |= {pair: pair for pair in ("xy", "xz", "yz")}

    def compute_support(items):
        return sum(
            set(items) <= set(basket_items) for basket_items in contents.values()
        )

    def find_smallest_identifying_set(items):
        return next(
            (subset for subset in subsets(items) if compute_support(subset) == 1), None
        )

    expected = sorted(
        (key, len(s), compute_support(s), find_smallest_identifying_set(s))
        for key, s in contents.items()
    )
    assert (
        collect_sorted_rows(find_identifying_sets(make_baskets(spark, contents)))
        == expected
    )


def test_skips_index_search_for_baskets_identified_by_a_pair(spark):
    contents = {"1": "abc", "2": "ade", "3": "bdf", "4": "cef", "5": "ab"}
    with mock.patch(
        "basketweave.operators.identifying.ItemsetIndex", wraps=ItemsetIndex
    ) as index_spy:
        actual = collect_sorted_rows(
            find_identifying_sets(make_baskets(spark, contents)),
            "basket",
            "crowd",
            "items",
        )
    pairs = {"1": "ac", "2": "ad", "3": "bd", "4": "ce"}
    assert actual == [
        *((key, 1, tuple(pair)) for key, pair in pairs.items()),
        ("5", 2, None),
    ]
    assert not index_spy.called


def test_identifying_sets_are_empty_for_empty_input(spark):
    assert find_identifying_sets(make_baskets(spark, {})).count() == 0


def assert_balanced(rows, num_zones):
    total_support = sum(support for _, support, _ in rows)
    assert {zone for *_, zone in rows} <= set(range(num_zones))
    for zone in range(num_zones):
        supports = sorted(
            support for _, support, item_zone in rows if item_zone == zone
        )
        assert num_zones * sum(supports[:-1]) <= total_support


def test_zones_separate_item_groups_that_never_cooccur(spark, tight_limits):
    rng = random.Random(5)
    contents = {
        str(n): [f"{n % 2}.{item}" for item in rng.sample(range(9), rng.randint(3, 6))]
        for n in range(80)
    }
    rows = collect_sorted_rows(
        assign_zones(make_baskets(spark, contents), zones=2, passes=3)
    )
    assert_balanced(rows, 2)
    group_zone_counts = Counter((item[0], zone) for item, _, zone in rows)
    assert sum(count for _, count in group_zone_counts.most_common(2)) >= 17
    assert assign_zones(make_baskets(spark, {}), zones=2).count() == 0


def test_picking_zones_reduce_zone_visits_by_twenty_percent(spark, data_dir):
    rows = collect_sorted_rows(picking_zones(spark, data_dir))
    baskets = [
        items
        for (items,) in collect_sorted_rows(
            load_customer_day_baskets(spark, data_dir).arrays(), "items"
        )
    ]
    assert {item: n for item, n, _ in rows} == Counter(
        item for items in baskets for item in items
    )
    assert_balanced(rows, 8)

    def count_zone_visits(zone_by_item):
        return sum(len({zone_by_item[item] for item in items}) for items in baskets)

    round_robin_zones = {
        row[0]: rank % 8 for rank, row in enumerate(sorted(rows, key=lambda r: -r[1]))
    }
    assert count_zone_visits(
        {item: zone for item, _, zone in rows}
    ) <= 0.8 * count_zone_visits(round_robin_zones)
