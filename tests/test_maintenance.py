from datetime import date, datetime

import pytest

from basketweave import Share, limits
from basketweave.jobs.edits import UserBasketTable
from basketweave.jobs.incremental import IncrementalItemsets
from basketweave.jobs.pair_supports import PairSupportTable
from basketweave.sources.tables import create_literal_df
from basketweave.streaming.job import PURCHASE_SCHEMA
from tests.helpers import (
    brute_force_supports,
    inject_manifest_failure,
    get_file_mtimes,
    generate_basket_contents,
    collect_sorted_rows,
    collect_supports,
)


def visits(spark, contents):
    rows = [
        (user, business)
        for user, businesses in contents.items()
        for business in businesses
    ]
    return create_literal_df(spark, rows, "user_id STRING, business_id STRING")


def make_edits_df(spark, *rows):
    """Build an edits DataFrame from (day of month, edit_id, edit_kind, user_id, business_id) tuples."""
    return create_literal_df(
        spark,
        [(datetime(2024, 3, day), *rest) for day, *rest in rows],
        "edited_at TIMESTAMP_NTZ, edit_id BIGINT, edit_kind STRING, user_id STRING,"
        " business_id STRING",
    )


def test_late_edits_never_override_newer_ones(spark, tmp_path):
    table = UserBasketTable(spark, str(tmp_path))
    table.load(visits(spark, {"ann": "ab", "bo": "ab", "cy": "a"}))
    newer_edits = make_edits_df(
        spark,
        (5, 1, "remove", "ann", "a"),
        (5, 2, "erase", "bo", None),
        (5, 3, "add", "cy", "b"),
        (5, 4, "add", "di", "a"),
    )
    older_edits = make_edits_df(
        spark,
        (5, 0, "add", "ann", "a"),
        (1, 6, "add", "bo", "c"),
        (1, 7, "erase", "cy", None),
        (1, 8, "remove", "di", "a"),
    )
    table.merge(newer_edits, 1)
    with inject_manifest_failure("/baskets/"), pytest.raises(OSError):
        table.merge(older_edits, 2)

    reopened_table = UserBasketTable(spark, str(tmp_path))
    for batch, version in ((newer_edits, 1), (older_edits, 2), (older_edits, 3)):
        reopened_table.merge(batch, version)
    assert collect_sorted_rows(reopened_table.read()) == [
        ("ann", ("b",)),
        ("cy", ("b",)),
        ("di", ("a",)),
    ]


def test_merge_deletes_zero_support_pairs_and_is_idempotent(spark, tmp_path):
    table = PairSupportTable(spark, str(tmp_path))
    table.load(visits(spark, {"ann": "abc", "bo": "ab"}))
    for version in (1, 1, 2):
        table.merge(
            make_edits_df(
                spark, (1, 1, "remove", "ann", "c"), (1, 2, "add", "bo", "d")
            ),
            version,
        )
        assert collect_sorted_rows(table.stored.read()) == [
            ("a", "b", 2),
            ("a", "d", 1),
            ("b", "d", 1),
        ]


def test_pair_supports_stay_correct_when_baskets_cross_width_limit(
    spark, tmp_path, either_limits, monkeypatch
):
    monkeypatch.setattr(limits, "WIDE_BASKET_ITEMS", 3)
    before = {"grows": "abc", "shrinks": "abcd", "wide": "abcde", "narrow": "de"}
    after = {"grows": "abce", "shrinks": "bcd", "wide": "bcde", "narrow": "de"}
    table = PairSupportTable(spark, str(tmp_path))
    table.load(visits(spark, before))
    edits = [("add", "grows", "e"), ("remove", "shrinks", "a"), ("remove", "wide", "a")]
    table.merge(
        make_edits_df(
            spark, *((1, edit_id, *edit) for edit_id, edit in enumerate(edits))
        ),
        1,
    )

    old_supports = brute_force_supports(before, sizes=[2])
    new_supports = brute_force_supports(after, sizes=[2])
    for version, expected in enumerate([old_supports, new_supports]):
        assert {
            (a, b): n for a, b, n in collect_sorted_rows(table.stored.read(version))
        } == expected
    support_rows = [
        (*pair, old_supports.get(pair, 0), new_supports.get(pair, 0))
        for pair in sorted(old_supports | new_supports)
    ]
    diff_df = table.compare(0, 1, min_support=2).drop("status")
    assert collect_sorted_rows(diff_df) == [
        row for row in support_rows if row[2] != row[3] and max(row[2:]) >= 2
    ]


def test_incremental_itemsets_match_full_recompute(spark, tmp_path):
    # The second batch is large enough to be mined on its own; the third is not. Both extend existing baskets.
    second_batch = {
        str(int(key) + 45): items
        for key, items in generate_basket_contents(seed=17).items()
    }
    batches = [
        generate_basket_contents(seed=16),
        second_batch,
        {"3": ["7", "007", "98"], "200": ["a"]},
    ]
    min_support, contents = Share(one_in=15, at_least=2), {}
    for version, batch in enumerate(batches):
        sale_date, arrival_time = date(2024, 1, 1), datetime(2024, 1, 2)
        purchases = [
            (sale_date, int(key), item, arrival_time)
            for key in batch
            for item in batch[key]
        ]
        purchases = create_literal_df(spark, purchases, PURCHASE_SCHEMA)
        old_supports = brute_force_supports(contents)
        contents = {
            key: [*contents.get(key, []), *batch.get(key, [])]
            for key in contents | batch
        }
        new_supports = brute_force_supports(contents)

        table = IncrementalItemsets(spark, str(tmp_path), min_support)
        for items, support_before, support_after, _ in collect_sorted_rows(
            table.update(purchases, version)
        ):
            assert (support_before, support_after) == (
                old_supports.get(items, 0),
                new_supports[items],
            )
        expected = brute_force_supports(contents, min_support.of(len(contents)))
        assert collect_supports(table.itemsets.read()) == expected

        mtimes_before = get_file_mtimes(tmp_path)
        table.update(purchases, version)
        assert get_file_mtimes(tmp_path) == mtimes_before
