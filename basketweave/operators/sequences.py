"""Operators for time-ordered events: sessionisation and sequential pattern mining."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count_if, expr, lag

from basketweave.functions.arithmetic import to_epoch_micros_ntz
from basketweave.operators.supports import Share
from basketweave.staging import (
    StagedTable,
    checkpoint_reliably,
    join_staged_table,
    shuffle_join,
    repartition_for_output,
    stage,
)


def with_sessions(
    events: DataFrame, actor_col: str, time_col: str, idle_timeout: timedelta
) -> DataFrame:
    """Add a ``session`` number that increments when an actor is idle for over ``idle_timeout``.

    Events with a null actor or time are dropped. Events are grouped into time buckets of length
    ``idle_timeout``, so an actor's events in one bucket always share a session. Only the buckets
    are sorted per actor, so a very active actor costs one row per bucket rather than per event.
    """
    timeout_micros = idle_timeout // timedelta(microseconds=1)
    bucketed_events = (
        events.dropna(subset=[actor_col, time_col])
        .withColumn("_at", to_epoch_micros_ntz(time_col))
        .withColumn("_slot", expr(f"_at - pmod(_at, {timeout_micros})"))
    )
    buckets = bucketed_events.groupBy(actor_col, "_slot").agg(
        expr("min(_at) AS _first"), expr("max(_at) AS _last")
    )
    actor_window = Window.partitionBy(actor_col).orderBy("_slot")
    is_new_session = col("_first") - lag("_last").over(actor_window) > timeout_micros
    sessions = buckets.withColumn("_break", is_new_session).select(
        actor_col, "_slot", count_if("_break").over(actor_window).alias("session")
    )
    return shuffle_join(bucketed_events, sessions, [actor_col, "_slot"]).drop(
        "_at", "_slot"
    )


def mine_frequent_paths(
    events: DataFrame, actor_col: str, day_col: str, item_col: str, min_support: Share
) -> DataFrame:
    """Return each frequent ``path`` of two or three items with its ``support``.

    An actor supports a path if its items occur in order on strictly increasing days. Because the
    threshold is a fraction of the actors, the number of frequent items is bounded, and so is the
    history of even the most active actor: one entry per frequent item, with at most one date per
    calendar day.
    """
    valid_events = (
        events.select(actor_col, day_col, item_col)
        .toDF("actor", "day", "item")
        .dropna()
    )
    days = expr("sort_array(collect_set(day)) AS days")
    item_days = checkpoint_reliably(valid_events.groupBy("actor", "item").agg(days))
    threshold = min_support.of(item_days.select("actor").distinct().count())

    def find_frequent(occurrences: DataFrame) -> DataFrame:
        supports = occurrences.groupBy(*occurrences.columns).agg(
            expr("count(*) AS support")
        )
        return supports.where(f"support >= {threshold}")

    # Items are looked up in histories repeatedly, which is much faster with numeric IDs.
    item_id = expr("monotonically_increasing_id() AS id")
    items = stage(find_frequent(item_days.select("item")).select("item", item_id))
    histories = _build_histories(join_staged_table(item_days, items, ["item"]))
    path_starts = histories.selectExpr(
        "*", "inline(arrays_zip(items, firsts)) AS (start, started)"
    )
    candidate_pairs = path_starts.selectExpr(
        "start", "started", "inline(arrays_zip(items, lasts)) AS (middle, last_day)"
    )
    pairs = stage(
        find_frequent(
            candidate_pairs.where("started < last_day").select("start", "middle")
        )
    )

    # Use the earliest day that completes the first two steps, so no valid third step is missed.
    prefix_matches = (
        join_staged_table(path_starts, pairs.select("start", "middle"), ["start"])
        .where(f"started < {_history_lookup_sql('lasts', 'middle')}")
        .withColumn(
            "reached",
            expr(
                f"array_min(filter({_history_lookup_sql('days', 'middle')}, d -> d > started))"
            ),
        )
    )
    candidate_triples = join_staged_table(
        prefix_matches, _triple_candidates(pairs), ["start", "middle"]
    )
    triples = find_frequent(
        candidate_triples.where(
            f"reached < {_history_lookup_sql('lasts', 'finish')}"
        ).select("start", "middle", "finish")
    )
    return _decode_paths(pairs.df.unionByName(triples, allowMissingColumns=True), items)


def _decode_paths(paths: DataFrame, items: StagedTable) -> DataFrame:
    for step in ("start", "middle", "finish"):
        paths = join_staged_table(
            paths, items.view(items.df.toDF(f"{step}_item", step)), [step], "left"
        )
    path_sql = "array_compact(array(start_item, middle_item, finish_item)) AS path"
    return paths.selectExpr(path_sql, "support")


def _build_histories(item_days: DataFrame) -> DataFrame:
    """Build one row per actor with aligned ``items``, ``days``, ``firsts`` and ``lasts`` arrays."""
    entry_sql = (
        "struct(id, days, days[0] AS first_day, element_at(days, -1) AS last_day)"
    )
    histories = stage(
        item_days.groupBy("actor")
        .agg(expr(f"collect_list({entry_sql}) AS entries"))
        .selectExpr(
            "entries.id AS items",
            "entries.days AS days",
            "entries.first_day AS firsts",
            "entries.last_day AS lasts",
        ),
        steps="coalesce(sum(pow(size(items), 2)), 0)",
    )
    return repartition_for_output(histories, histories.metrics["steps"])


def _history_lookup_sql(array_col: str, item_col: str) -> str:
    """Build SQL that looks up an item's entry in a history array, or null if the item is absent."""
    return f"get({array_col}, int(array_position(items, {item_col})) - 1)"


def _triple_candidates(pairs: StagedTable) -> StagedTable:
    """Generate the three-item paths whose two-item subsequences are all frequent."""

    def alias_pairs(*columns: str) -> StagedTable:
        return pairs.view(pairs.df.select("start", "middle").toDF(*columns))

    triples = join_staged_table(
        pairs.df.select("start", "middle"), alias_pairs("middle", "finish"), ["middle"]
    )
    return stage(
        join_staged_table(
            triples, alias_pairs("start", "finish"), ["start", "finish"], "left_semi"
        )
    )
