import random
from collections import Counter
from datetime import date, datetime, timedelta
from itertools import accumulate, combinations, pairwise

from basketweave import Share
from basketweave.operators.sequences import mine_frequent_paths, with_sessions
from basketweave.sources.tables import create_literal_df
from tests.helpers import collect_sorted_rows


def test_new_session_starts_only_when_gap_exceeds_idle_timeout(spark):
    idle_timeout = timedelta(hours=3)
    microsecond = timedelta(microseconds=1)
    gaps = [
        timedelta(0),
        idle_timeout,
        idle_timeout,
        idle_timeout + microsecond,
        microsecond,
        10 * idle_timeout,
    ]
    # Cover a DST gap in the Spark session time zone (2024-03-10) and pre-epoch timestamps (1969).
    events = []
    for actor, start in (
        ("ann", datetime(2024, 3, 10, 0, 30)),
        ("bo", datetime(1969, 12, 31, 20)),
    ):
        events += [
            (actor, event_time) for event_time in accumulate(gaps, initial=start)
        ]
    events_df = create_literal_df(
        spark, [*events, ("ann", None)], "actor STRING, at TIMESTAMP_NTZ"
    )
    sessions = collect_sorted_rows(
        with_sessions(events_df, "actor", "at", idle_timeout), "actor", "at", "session"
    )
    assert [session for *_, session in sessions] == [0, 0, 0, 0, 1, 1, 2] * 2


def test_frequent_paths_match_brute_force(spark, either_limits):
    rng = random.Random(20)
    days = [date(2024, 1, day) for day in range(1, 6)]
    histories = {
        actor: sorted((rng.choice(days), rng.choice("aabcd")) for _ in range(7))
        for actor in range(20)
    }
    supports = Counter()
    for history in histories.values():
        subsequences = [
            seq for length in (2, 3) for seq in combinations(history, length)
        ]
        strictly_ordered = [
            seq for seq in subsequences if all(a[0] < b[0] for a, b in pairwise(seq))
        ]
        supports.update({tuple(item for _, item in seq) for seq in strictly_ordered})

    rows = [
        (actor, *event) for actor, history in histories.items() for event in history
    ]
    events_df = create_literal_df(
        spark, [*rows, (99, None, "a")], "who INT, day DATE, what STRING"
    )
    paths_df = mine_frequent_paths(events_df, "who", "day", "what", Share(one_in=7))
    assert dict(collect_sorted_rows(paths_df)) == {
        path: count for path, count in supports.items() if count >= 3
    }
