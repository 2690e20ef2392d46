"""Batch-by-batch tests of the streaming jobs, including recovery from a failure between writes."""

import random
from collections import Counter
from datetime import date, datetime, timedelta
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from basketweave import Share, limits, mine
from basketweave.sources.durable import KeyedTable
from basketweave.sources.tables import create_literal_df
from basketweave.streaming.job import PURCHASE_SCHEMA, VISIT_SCHEMA
from basketweave.streaming.replay import replay_rows
from basketweave.streaming.retail import (
    BasketAssembly,
    RetailIngest,
    WatchlistAlerts,
    WindowPairs,
)
from basketweave.streaming.visits import (
    FrequentBusinessSets,
    BusinessHeavyHitters,
    OnTimeVisitorCounts,
)
from tests.helpers import (
    brute_force_supports,
    inject_manifest_failure,
    generate_basket_contents,
    collect_sorted_rows,
)

DAY = date(2024, 1, 1)


def at(day, hour=0):
    return datetime(2024, 1, day, hour)


class StreamHarness:
    """Run a streaming job against a landing directory, using a new job instance for each run."""

    def __init__(self, spark, base_dir, job_class, *job_args):
        self.spark = spark
        self.landing = base_dir / "landing"
        self.landing.mkdir()
        self.open = lambda: job_class(spark, str(base_dir / "job"), *job_args)

    def land(self, rows, schema):
        df = create_literal_df(self.spark, rows, schema).coalesce(1)
        df.write.parquet(str(self.landing), mode="append")

    def sell(self, arrival_time, baskets):
        rows = [
            (DAY, customer, item, arrival_time)
            for customer in baskets
            for item in baskets[customer]
        ]
        self.land(rows, PURCHASE_SCHEMA)

    def run(self, failing_once_at=None):
        if failing_once_at:
            with (
                inject_manifest_failure(failing_once_at),
                pytest.raises(StreamingQueryException),
            ):
                self.open().catch_up(str(self.landing))
        self.open().catch_up(str(self.landing))
        return collect_sorted_rows(self.open().result())


def test_retail_ingest(spark, tmp_path):
    # Synthetic point-of-sale records, including a malformed one.
    stream = StreamHarness(spark, tmp_path, RetailIngest)
    (stream.landing / "1.csv").write_text(
        "header\n1/2/24,7,,,,5\nbroken\n1/2/2024,07,,,,05\n"
    )
    assert stream.run() == [("01/02/24-7", "5", 2)]
    (stream.landing / "2.csv").write_text(
        "1/2/24,7,,,,5\n1/2/24,7,,,,5\n1/2/24,7,,,,6\n\n"
    )
    assert stream.run(failing_once_at="/pairs/") == [
        ("01/02/24-7", "5", 3),
        ("01/02/24-7", "6", 1),
    ]
    assert collect_sorted_rows(stream.open().rejects.read(), "line_no", "raw_line") == [
        (3, "broken"),
        (4, ""),
    ]


def test_basket_assembly_merges_late_rows_and_deduplicates(spark, tmp_path):
    stream = StreamHarness(spark, tmp_path, BasketAssembly)
    stream.sell(at(2), {1: "b", 2: "b", 3: "b"})
    stream.run()
    stream.sell(at(30), {1: "a", 2: "b"})
    stream.sell(at(1), {3: "b"})
    assert stream.run(failing_once_at="/baskets/") == [
        (DAY, 1, ("a", "b"), at(30)),
        (DAY, 2, ("b",), at(2)),
        (DAY, 3, ("b",), at(1)),
    ]


def test_catch_up_processes_multiple_batches(spark, tmp_path):
    stream = StreamHarness(spark, tmp_path, BasketAssembly)
    for day, product in enumerate("abc", start=1):
        stream.sell(at(day), {1: product})
    job = stream.open()
    job.catch_up(str(stream.landing), files_per_batch=1)
    assert len(list(tmp_path.glob("job/checkpoint/commits/[0-9]"))) == 3
    assert collect_sorted_rows(job.result()) == [(DAY, 1, ("a", "b", "c"), at(3))]


@pytest.mark.parametrize(
    "job",
    [(BasketAssembly,), (WindowPairs, Share(one_in=2))],
    ids=["baskets", "windows"],
)
def test_backfill_handles_period_with_no_data(spark, tmp_path, job):
    job_class, *job_args = job
    purchases_df = create_literal_df(
        spark, [(DAY, 1, "a", at(1)), (DAY, 1, "b", at(30))], PURCHASE_SCHEMA
    )
    result_df = replay_rows(
        job_class(spark, str(tmp_path), *job_args), purchases_df, PURCHASE_SCHEMA
    )
    assert len(list(tmp_path.glob("checkpoint/commits/[0-9]"))) == 3
    assert result_df.count() == (7 if job_class is WindowPairs else 1)


def test_alert_is_emitted_once_by_batch_that_completes_itemset(spark, tmp_path):
    itemsets = [(1, ["a", "b"]), (2, ["b", "a", None]), (3, ["a", "a"])]
    watchlist_df = create_literal_df(
        spark, itemsets, "set_id BIGINT, product_ids ARRAY<STRING>"
    )
    stream = StreamHarness(spark, tmp_path, WatchlistAlerts, watchlist_df)
    stream.sell(at(1), {7: "ab", 8: "a"})
    assert stream.run() == [(1, DAY, 7, at(1)), (2, DAY, 7, at(1))]
    stream.sell(at(9), {7: "bc", 8: "b"})
    assert stream.run(failing_once_at="/alerts/") == [
        (set_id, DAY, *completion)
        for set_id in (1, 2)
        for completion in ((7, at(1)), (8, at(9)))
    ]


def test_window_pair_is_removed_when_late_baskets_raise_min_support(
    spark, tmp_path, either_limits
):
    stream = StreamHarness(spark, tmp_path, WindowPairs, Share(one_in=2, at_least=2), 2)
    window_starts = [date(2023, 12, 31), DAY]
    stream.sell(at(1), {1: "ab", 2: "abcde"})
    assert stream.run() == [(start, "a", "b", 2, 2) for start in window_starts]
    stream.sell(at(30), {3: "cd", 4: "cdxyz", 5: "a"})
    assert stream.run(failing_once_at="/pairs/") == [
        (start, "c", "d", 3, 5) for start in window_starts
    ]


def test_window_pairs_match_brute_force_and_late_row_only_pairs_its_basket(
    spark, tmp_path
):
    job = WindowPairs(spark, str(tmp_path), Share(one_in=12, at_least=2), days=2)
    baskets = {}
    batches = [
        generate_basket_contents(seed=1),
        generate_basket_contents(seed=2, count=70),
        {"3": ["late"]},
    ]
    for version, batch in enumerate(batches):
        rows = [
            (DAY + timedelta(int(k) % 3), int(k), i, at(9))
            for k in batch
            for i in batch[k]
        ]
        # Some baskets become wide in the second batch and stay wide despite the third's higher limit.
        with mock.patch.object(limits, "WIDE_BASKET_ITEMS", 100 if version == 2 else 7):
            job.apply(create_literal_df(spark, rows, PURCHASE_SCHEMA), version)
        baskets = {k: {*baskets.get(k, []), *batch.get(k, [])} for k in baskets | batch}
        expected = []
        for start in range(-1, 3):
            window_baskets = {
                k: items for k, items in baskets.items() if 0 <= int(k) % 3 - start < 2
            }
            pairs = brute_force_supports(
                window_baskets, max(2, -(-len(window_baskets) // 12)), sizes=[2]
            )
            expected += [
                (DAY + timedelta(start), *p, n, len(window_baskets))
                for p, n in pairs.items()
            ]
        assert collect_sorted_rows(job.result()) == sorted(expected)
    assert job.daily.read(2).count() - job.daily.read(1).count() <= len(baskets["3"])


def test_product_is_paired_once_it_becomes_frequent(spark, tmp_path):
    job = WindowPairs(spark, str(tmp_path), Share(one_in=100, at_least=2), days=2)

    def apply_purchases(version, day, baskets):
        rows = [
            (day, customer, item, at(9))
            for customer in baskets
            for item in baskets[customer]
        ]
        job.apply(create_literal_df(spark, rows, PURCHASE_SCHEMA), version)

    apply_purchases(0, DAY, {1: "abxy", 2: "abz"})
    assert collect_sorted_rows(job.daily.read().dropna()) == [(DAY, "a", "b", 2)]
    apply_purchases(1, DAY + timedelta(1), {3: "ax"})
    previous_window_row = (DAY - timedelta(1), "a", "b", 2, 2)
    assert collect_sorted_rows(job.result()) == [
        previous_window_row,
        (DAY, "a", "b", 2, 3),
        (DAY, "a", "x", 2, 3),
    ]


def test_business_sets_match_brute_force_after_each_batch(spark, tmp_path):
    job = FrequentBusinessSets(spark, str(tmp_path), 4)
    rng = random.Random(4)
    arrivals_by_user = {}
    for version, count in enumerate([30, 45, 6]):
        batch = generate_basket_contents(seed=version, count=count, largest=4)
        rows = [
            (u, b, None, at(rng.randint(1, 9) + 5 * version))
            for u in batch
            for b in batch[u]
        ]
        job.apply(create_literal_df(spark, rows, VISIT_SCHEMA), version)
        for user, business, _, arrival_time in rows:
            arrivals = arrivals_by_user.setdefault(user, {})
            arrivals[business] = min(arrival_time, arrivals.get(business, arrival_time))
        expected = []
        for items, support in brute_force_supports(arrivals_by_user, 4).items():
            matches = (
                arrivals
                for arrivals in arrivals_by_user.values()
                if arrivals.keys() >= set(items)
            )
            expected.append(
                (items, support, sorted(max(map(m.get, items)) for m in matches)[3])
            )
        assert collect_sorted_rows(job.result()) == sorted(expected)


def test_visit_to_popular_business_does_not_reprocess_all_its_visitors(spark, tmp_path):
    job = FrequentBusinessSets(spark, str(tmp_path), 3)
    history = [(str(user), "chain") for user in range(1, 200)] + [
        (user, "pub") for user in "012"
    ]
    with mock.patch("basketweave.streaming.visits.mine", wraps=mine) as mine_spy:
        for version, pairs in enumerate([history, [("0", "chain")]]):
            rows = [(*pair, None, at(version + 1)) for pair in pairs]
            job.apply(create_literal_df(spark, rows, VISIT_SCHEMA), version)
    assert [call.args[0].count for call in mine_spy.call_args_list] == [200, 3]
    expected = [
        (("chain",), 200, at(1)),
        (("chain", "pub"), 3, at(2)),
        (("pub",), 3, at(1)),
    ]
    assert collect_sorted_rows(job.result()) == expected


def test_infrequent_businesses_are_never_broadcast(spark, tmp_path):
    job = FrequentBusinessSets(spark, str(tmp_path), 2)
    batches = [[("1", "a"), ("2", "a"), ("1", "b")], [("2", "b"), ("2", "rare")]]
    with mock.patch.object(F, "broadcast", wraps=broadcast) as broadcast_spy:
        for version, pairs in enumerate(batches):
            rows = [(*pair, None, at(version + 1)) for pair in pairs]
            job.apply(create_literal_df(spark, rows, VISIT_SCHEMA), version)
    assert collect_sorted_rows(job.result()) == [
        (("a",), 2, at(1)),
        (("a", "b"), 2, at(2)),
        (("b",), 2, at(2)),
    ]
    item_dfs = [
        call.args[0]
        for call in broadcast_spy.call_args_list
        if call.args[0].columns == ["item"]
    ]
    assert {item for df in item_dfs for (item,) in collect_sorted_rows(df)} == {
        "a",
        "b",
    }


def test_business_sets_are_updated_from_wide_baskets(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(limits, "WIDE_BASKET_ITEMS", 2)
    job = FrequentBusinessSets(spark, str(tmp_path), 2)
    for version, pairs in enumerate([["1b", "1c", "2b", "2c", "3c"], ["1a", "2a"]]):
        rows = [(*pair, None, at(version + 1)) for pair in pairs]
        job.apply(create_literal_df(spark, rows, VISIT_SCHEMA), version)
    supports = brute_force_supports({1: "abc", 2: "abc", 3: "c"}, 2)
    assert collect_sorted_rows(job.result()) == sorted(
        (s, n, at(1 + ("a" in s))) for s, n in supports.items()
    )


def make_visit_batch(spark, day, pairs):
    return create_literal_df(
        spark, [(*pair, None, at(day)) for pair in pairs], VISIT_SCHEMA
    )


def test_batch_does_not_recount_visitors_or_build_baskets_twice(spark, tmp_path):
    job = FrequentBusinessSets(spark, str(tmp_path), 2)
    job.apply(make_visit_batch(spark, 1, ["1a", "1b", "2a"]), 0)
    with (
        mock.patch.object(job._visitors, "read", wraps=job._visitors.read) as read_spy,
        mock.patch.object(job, "_baskets", wraps=job._baskets) as baskets_spy,
    ):
        job.apply(make_visit_batch(spark, 2, ["2b"]), 1)
    assert not read_spy.called
    input_rows = [
        row
        for call in baskets_spy.mock_calls
        for row in collect_sorted_rows(call.args[0], "user_id", "item")
    ]
    assert sorted(input_rows) == [
        (user, business) for user in "12" for business in "ab"
    ]
    assert collect_sorted_rows(job.result()) == [
        (("a",), 2, at(1)),
        (("a", "b"), 2, at(2)),
        (("b",), 2, at(2)),
    ]


def test_job_resumes_without_counts_table_and_handles_nulls_and_duplicates(
    spark, tmp_path
):
    dirty_visits = [(None, "a"), ("1", None), ("1", "c"), ("1", "c")]
    initial_job = FrequentBusinessSets(spark, f"{tmp_path}/job", 2)
    initial_job._counts = mock.create_autospec(KeyedTable, instance=True)
    initial_job.apply(make_visit_batch(spark, 1, [*dirty_visits, ("1", "")]), 0)
    resumed_job = FrequentBusinessSets(spark, f"{tmp_path}/job", 2)
    resumed_job.apply(make_visit_batch(spark, 2, []), 1)
    resumed_job.apply(
        make_visit_batch(spark, 3, [*dirty_visits, ("", ""), ("", "a")]), 2
    )
    assert collect_sorted_rows(resumed_job.result()) == [(("",), 2, at(3))]


def test_business_sets_are_up_to_date_after_each_batch(spark, tmp_path):
    def write_visits(day, *pairs):
        stream.land(
            [(user, business, None, at(day)) for user, business in pairs], VISIT_SCHEMA
        )

    stream = StreamHarness(spark, tmp_path, FrequentBusinessSets, 2)
    write_visits(2, "1a", "1b", "2a", "8z", "9z")
    assert stream.run() == [(("a",), 2, at(2)), (("z",), 2, at(2))]
    write_visits(5, "2b", "3a", "1a")
    expected = [
        (("a",), 3, at(2)),
        (("a", "b"), 2, at(5)),
        (("b",), 2, at(5)),
        (("z",), 2, at(2)),
    ]
    assert stream.run(failing_once_at="/itemsets/") == expected
    write_visits(3, "4b")
    assert stream.run() == [*expected[:2], (("b",), 3, at(3)), expected[3]]


def test_on_time_counts_quarantine_late_rows_and_evict_state_for_closed_days(
    spark, tmp_path
):
    stream = StreamHarness(spark, tmp_path, OnTimeVisitorCounts)
    future_visit = ("9", "a", at(30), at(1, 12))
    stream.land([("1", "a", at(1, 9), at(1, 9)), future_visit], VISIT_SCHEMA)
    stream.run()
    late_visit = ("3", "a", at(1, 9), at(2, 10))
    repeat_visit = ("1", "a", at(1, 22), at(2, 8))
    on_time_visit = ("2", "a", at(1, 23), at(2, 23))
    stream.land([repeat_visit, late_visit, on_time_visit], VISIT_SCHEMA)
    stream.run(failing_once_at="/supports/")
    stream.land([("1", "a", at(9), at(9)), (*future_visit[:3], at(9))], VISIT_SCHEMA)

    assert stream.run() == [
        (DAY, "a", 2),
        (date(2024, 1, 9), "a", 1),
        (date(2024, 1, 30), "a", 1),
    ]
    assert collect_sorted_rows(stream.open().late.read()) == [late_visit]
    assert stream.open().visitors.read().count() == 2


def test_every_valid_visit_is_counted_or_quarantined(spark, tmp_path):
    stream = StreamHarness(spark, tmp_path, OnTimeVisitorCounts)
    timestamps = [datetime(1969, 12, 31, 9), datetime(1970, 1, 1), at(9)]
    for ts in timestamps:
        stream.land([("1", "a", ts, ts)], VISIT_SCHEMA)
        stream.run()
    closed_day_visit = ("2", "a", at(7, 23), at(7, 23))
    open_day_visit = ("2", "a", at(8), at(8))
    stream.land([closed_day_visit, open_day_visit], VISIT_SCHEMA)
    expected = sorted((ts.date(), "a", 1) for ts in [*timestamps, at(8)])
    assert stream.run(failing_once_at="/visitors/") == expected
    assert collect_sorted_rows(stream.open().late.read()) == [closed_day_visit]


@pytest.mark.parametrize("total", [300, 550, 780])
def test_heavy_hitters_are_exact_for_short_stream(spark, tmp_path, total):
    counts = Counter({f"{row_count} rows": row_count for row_count in (2, 3, 4)})
    counts.update(f"single {i}" for i in range(total - counts.total()))
    stream = StreamHarness(spark, tmp_path, BusinessHeavyHitters, 0.005, 2000)
    stream.land([(business,) for business in counts.elements()], "business_id STRING")
    assert dict(stream.run()) == {
        name: n for name, n in counts.items() if 200 * n >= total
    }


def test_heavy_hitters_have_bounded_error_and_state_size(spark, tmp_path):
    rng = random.Random(18)
    batches = [
        [f"local {rng.randrange(900)}" for _ in range(1000)] + [None] for _ in range(3)
    ]
    for batch, burst_key in zip(batches, ("early", "middling", "late"), strict=True):
        batch += ["steady"] * 65 + [burst_key] * (
            90 if burst_key == "middling" else 200
        )
    stream = StreamHarness(spark, tmp_path, BusinessHeavyHitters, 0.05, 50)
    for batch in batches:
        stream.land([(business,) for business in batch], "business_id STRING")
        estimates = dict(stream.run(failing_once_at="/summaries/"))

    counts = Counter(business for batch in batches for business in batch if business)
    assert estimates.keys() == {"early", "late", "steady"}
    assert all(
        0 <= counts[name] - estimate <= counts.total() / 51
        for name, estimate in estimates.items()
    )
    summaries = stream.open().summaries
    assert all(summaries.load(name).count() <= 50 for name in summaries.names())
