"""Streaming jobs over user visits to businesses."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, explode, expr, struct
from pyspark.sql.streaming import DataStreamReader

from basketweave import limits
from basketweave.jobs.cell_store import BasketItemStore
from basketweave.operators.baskets import Baskets
from basketweave.operators.containment import containing
from basketweave.operators.mining import mine
from basketweave.operators.ordering import with_row_number, top_n_per_group
from basketweave.sources.durable import AppendOnlyTable, KeyedTable, WriteOnceTableStore
from basketweave.sources.partitioning import by_days
from basketweave.sources.tables import create_literal_df
from basketweave.staging import (
    StagedTable,
    checkpoint_reliably,
    join_staged_table,
    shuffle_join,
    stage,
)
from basketweave.streaming.job import VISIT_SCHEMA, StreamJob, read_parquet_stream

# Once anchors reach this fraction of visits, filtering to their visitors costs more than it saves.
_SELECTIVITY_THRESHOLD = 0.25


class FrequentBusinessSets(StreamJob):
    """Track business itemsets shared by ``min_support`` users, and when each became frequent.

    Each batch adds its users' newly completed itemsets to the stored support counts. To find new
    itemsets, each user's businesses are ranked by descending support. If a prefix of that ranking
    is a stored itemset, all its subsets are stored too, so any new itemset must contain a business
    after the prefix, called an *anchor*. Only visitors of anchors are read and mined. A large chain
    ranks first for all its visitors, so it is not an anchor.
    """

    def __init__(self, spark: SparkSession, job_dir: str, min_support: int):
        super().__init__(spark, job_dir)
        self._min_support = min_support
        self._cells = BasketItemStore(
            spark, f"{job_dir}/cells", ["user_id STRING"], "business_id"
        )
        self._visitors = KeyedTable(
            spark,
            f"{job_dir}/visitors",
            "item STRING, user_id STRING",
            ["item", "user_id"],
        )
        self._counts = KeyedTable(
            spark, f"{job_dir}/counts", "item STRING, visitors BIGINT", ["item"]
        )
        # Each itemset is stored with its first item as the leading key column.
        self._itemsets = KeyedTable(
            spark,
            f"{job_dir}/itemsets",
            "item STRING, items ARRAY<STRING>, support BIGINT, frequent_at TIMESTAMP_NTZ",
            ["item", "items"],
        )

    def source(self, reader: DataStreamReader, landing_dir: str) -> DataFrame:
        return read_parquet_stream(reader, landing_dir, VISIT_SCHEMA)

    def apply(self, batch_df: DataFrame, version: int) -> None:
        has_history = bool(self._itemsets.versions(up_to=version - 1))
        if has_history:
            # With existing state, the store reads the batch twice, first to find its users.
            batch_df = checkpoint_reliably(
                batch_df.select("user_id", "business_id", "received_at")
            )
        affected = self._cells.absorb(batch_df, version)
        if not affected.rows:
            return
        self._visitors.insert(version, affected.df.where("is_new"))
        deltas_df = affected.df.groupBy("item").agg(expr("count_if(is_new) AS gain"))
        if has_history:
            # Most businesses in a batch are rare, so only frequent ones are broadcast or ranked.
            updates_df = self._changed_sets(
                affected.df, stage(deltas_df).shuffled(), version
            )
        else:
            self._counts.insert(
                version, deltas_df.withColumnRenamed("gain", "visitors")
            )
            baskets = self._baskets(affected.df, "arrived_at")
            updates_df = self._dated(mine(baskets, self._min_support), baskets)
        self._itemsets.merge(version, updates_df.withColumn("item", col("items")[0]))

    def result(self) -> DataFrame:
        return self._itemsets.read().drop("item")

    def _changed_sets(
        self, affected_df: DataFrame, deltas: StagedTable, version: int
    ) -> DataFrame:
        stored = stage(
            self._itemsets.read(version - 1, among=deltas.select("item")).drop("item")
        )
        item_supports = stored.where("size(items) = 1").select(
            expr("items[0] AS item"), "support"
        )
        frequent = self._frequent_businesses(deltas, item_supports, version)
        baskets, ranked_df = self._ranked(
            join_staged_table(affected_df, frequent, ["item"])
        )
        matches_df = checkpoint_reliably(
            containing(baskets, stored.df).selectExpr(
                "user_id",
                *stored.df.columns,
                "array_max(values.place) AS last_place",
                "array_contains(values.is_new, true) AS is_new",
                # An out-of-order row can change the time at which an itemset became frequent.
                "(array_min(values.changed_at) < frequent_at) IS TRUE AS is_early",
            )
        )
        itemset_deltas_df = matches_df.groupBy(*stored.df.columns).agg(
            expr("count_if(is_new) AS gain"), expr("some(is_early) AS is_early")
        )
        stable = stage(itemset_deltas_df.where("NOT is_early"))
        updates_df = stable.df.where("gain > 0")
        updates_df = updates_df.selectExpr(
            "items", "support + gain AS support", "frequent_at"
        )

        anchors = self._with_visits(self._anchors(ranked_df, matches_df)).select("item")
        if not anchors.rows:
            return updates_df
        anchor_baskets = self._cells_around(
            anchors, frequent.select("item"), baskets, version
        )
        # These baskets give complete support counts only for itemsets that contain an anchor.
        exploded_df = mine(anchor_baskets, self._min_support).withColumn(
            "item", explode("items")
        )
        anchored_df = join_staged_table(
            exploded_df, anchors, ["item"], "left_semi"
        ).drop("item")
        return updates_df.union(
            self._dated(
                join_staged_table(anchored_df, stable, ["items"], "left_anti"),
                anchor_baskets,
            )
        )

    def _frequent_businesses(
        self, deltas: StagedTable, item_supports: StagedTable, version: int
    ) -> StagedTable:
        """Return the currently frequent businesses with their stored ``support`` (0 if missing).

        As a side effect, add each business's ``gain`` to its stored visitor count.
        """
        if not self._counts.versions(up_to=version - 1):
            # Backfill the counts for job directories that predate the counts table.
            visitors_by_item = self._visitors.read(version - 1).groupBy("item")
            self._counts.insert(
                version - 1, visitors_by_item.agg(expr("count(*) AS visitors"))
            )
        # The aggregation already selects the batch's businesses; join only if it prunes buckets.
        lookup_keys = (
            deltas.select("item") if deltas.rows < limits.TABLE_BUCKETS else None
        )
        counts_df = checkpoint_reliably(
            self._counts.read(version - 1, lookup_keys)
            .unionByName(deltas.df, allowMissingColumns=True)
            .unionByName(item_supports.df, allowMissingColumns=True)
            .groupBy("item")
            .agg(
                expr("max(gain) AS gain"),
                expr("coalesce(max(visitors), 0) + max(gain) AS visitors"),
                expr("coalesce(max(support), 0) AS support"),
            )
            .where("gain IS NOT NULL")
        )
        self._counts.merge(version, counts_df.where("gain > 0"))
        frequent_df = counts_df.where(f"support > 0 OR visitors >= {self._min_support}")
        return self._with_visits(frequent_df.select("item", "support"))

    def _with_visits(self, frequent_df: DataFrame) -> StagedTable:
        """Stage frequent businesses with a ``visits`` metric, a lower bound on their visits."""
        return stage(frequent_df, visits=f"sum(greatest(support, {self._min_support}))")

    def _cells_around(
        self,
        anchors: StagedTable,
        frequent: StagedTable,
        affected: Baskets,
        version: int,
    ) -> Baskets:
        """Return visits to ``frequent`` businesses, covering at least all visitors of anchors.

        Basket values are arrival times. The ``affected`` baskets are reused when reading all users.
        """
        if (
            anchors.metrics["visits"]
            < _SELECTIVITY_THRESHOLD * frequent.metrics["visits"]
        ):
            users = stage(
                self._visitors.read(version, among=anchors).select("user_id").distinct()
            )
            visits_df = join_staged_table(
                self._cells.read(version, among=users), frequent, ["item"], "left_semi"
            )
            return self._baskets(checkpoint_reliably(visits_df), "arrived_at")

        visits_df = self._cells.read(version - 1, among=frequent)
        visits_df = shuffle_join(visits_df, affected.sizes(), affected.key, "left_anti")
        unaffected = self._baskets(checkpoint_reliably(visits_df), "arrived_at")
        narrow_df = affected.narrow.withColumn("values", col("values.arrived_at"))
        wide_df = unaffected.wide
        if affected.wide is not None:
            affected_wide_df = affected.wide.withColumn(
                "value", col("value.arrived_at")
            )
            wide_df = (
                affected_wide_df
                if wide_df is None
                else affected_wide_df.unionByName(wide_df)
            )
        pair_rows = (affected.pair_rows or 0) + (unaffected.pair_rows or 0)
        return Baskets(
            affected.key, narrow_df.unionByName(unaffected.narrow), wide_df, pair_rows
        )

    def _ranked(self, visits_df: DataFrame) -> tuple[Baskets, DataFrame]:
        """Rank each user's businesses by ``support``, returning both baskets and exploded rows."""
        attributes = struct("support", "is_new", "is_changed", "arrived_at")
        unranked = self._baskets(
            visits_df.withColumn("facts", attributes), "facts", materialise=False
        )
        order_sql = "sort_array(transform(values, (v, slot) -> struct(-v.support, slot AS slot))).slot"
        ranks_sql = f"sort_array(transform({order_sql}, (slot, n) -> struct(slot, n + 1L AS place))).place"
        value_sql = """struct(
            place AS place, value.support AS support, value.is_new AS is_new,
            value.arrived_at AS arrived_at,
            if(value.is_changed, value.arrived_at, NULL) AS changed_at
        )"""
        values = expr(f"zip_with(values, {ranks_sql}, (value, place) -> {value_sql})")
        narrow = stage(
            unranked.narrow.withColumn("values", values),
            pair_rows="sum(size(items) * size(items)) / 2",
        )
        baskets = Baskets(
            unranked.key, narrow.df, pair_rows=narrow.metrics["pair_rows"]
        )
        explode_expr = expr("inline(arrays_zip(items, values)) AS (item, value)")
        ranked_df = baskets.narrow.select("user_id", explode_expr)
        if unranked.wide is not None:
            wide_df = with_row_number(
                unranked.wide, [desc("value.support"), "item"], within=["user_id"]
            )
            baskets.wide = wide_df.selectExpr(
                "user_id", "item", f"{value_sql} AS value"
            )
            ranked_df = ranked_df.union(baskets.wide)
        fields = [
            "value.place",
            "value.support",
            "value.changed_at IS NOT NULL AS is_changed",
        ]
        return baskets, ranked_df.selectExpr("user_id", "item", *fields)

    @staticmethod
    def _anchors(ranked_df: DataFrame, matches_df: DataFrame) -> DataFrame:
        """Return businesses that can rank last in a batch user's new or backdated itemset."""
        changes_df = ranked_df.where("is_changed").select("user_id", "place")
        start_rank_sql = "greatest(changed, least(coalesce(stored_to, 0) + 1, misdated_from)) AS start"
        start_ranks_df = (
            matches_df.unionByName(changes_df, allowMissingColumns=True)
            .groupBy("user_id")
            .agg(
                expr(
                    "max(last_place) FILTER (WHERE last_place = size(items)) AS stored_to"
                ),
                expr("min(last_place) FILTER (WHERE is_early) AS misdated_from"),
                expr("min(place) AS changed"),
            )
            .where("changed IS NOT NULL")
            .selectExpr("user_id", start_rank_sql)
        )
        anchors_df = shuffle_join(ranked_df, start_ranks_df, ["user_id"]).where(
            "place >= start"
        )
        return anchors_df.select("item", "support").distinct()

    def _baskets(
        self, visits_df: DataFrame, value_col: str, materialise: bool = True
    ) -> Baskets:
        key_cols = self._cells.key
        return Baskets.from_rows(
            visits_df, key_cols, "item", value=value_col, materialise=materialise
        )

    def _dated(self, itemsets_df: DataFrame, baskets: Baskets) -> DataFrame:
        completions_df = containing(baskets, itemsets_df).selectExpr(
            "items", "support", "array_max(values) AS frequent_at"
        )
        earliest_df = top_n_per_group(
            completions_df, ["items"], ["frequent_at"], self._min_support
        )
        return earliest_df.where(f"place = {self._min_support}").drop("place")


class OnTimeVisitorCounts(StreamJob):
    """Count distinct daily visitors per business, allowing rows to arrive up to ``hours`` late.

    ``visitors`` holds the deduplication state. A day's state is evicted once the watermark (the
    latest arrival time minus ``hours``) passes that day. Every valid row is either counted or
    written to ``late``, which also gets on-time rows whose file lands after their day has closed.
    """

    def __init__(self, spark: SparkSession, job_dir: str, hours: int = 24):
        super().__init__(spark, job_dir)
        self._grace = f"INTERVAL {hours} HOURS"
        self.late = AppendOnlyTable(spark, f"{job_dir}/late", VISIT_SCHEMA)
        self.visitors = KeyedTable(
            spark,
            f"{job_dir}/visitors",
            "visit_day DATE, business_id STRING, user_id STRING",
            ["visit_day", "business_id", "user_id"],
            by_days("visit_day", 1),
            keep_versions=2,
        )
        self._supports = KeyedTable(
            spark,
            f"{job_dir}/supports",
            "visit_day DATE, business_id STRING, support BIGINT",
            ["visit_day", "business_id"],
            by_days("visit_day"),
        )

    def source(self, reader: DataStreamReader, landing_dir: str) -> DataFrame:
        return read_parquet_stream(reader, landing_dir, VISIT_SCHEMA).dropna()

    def apply(self, batch_df: DataFrame, version: int) -> None:
        # Days are counted from the Unix epoch, matching the partitions of the visitors table.
        watermark_day = self.visitors.notes(version - 1).get(
            "first_partition", -(2**31)
        )
        is_late_sql = f"received_at > visited_at + {self._grace} OR unix_date(visit_day) < {watermark_day}"
        dated_df = batch_df.withColumn("visit_day", expr("date(visited_at)"))
        staged_batch = stage(
            dated_df.withColumn("is_late", expr(is_late_sql)),
            first_open=f"unix_date(date(max(received_at) - {self._grace}))",
        )
        if not staged_batch.rows:
            return
        self.late.append(version, staged_batch.df.where("is_late"))
        visits = stage(
            staged_batch.df.where("NOT is_late").select(*self.visitors.key).distinct()
        )
        existing_visits = visits.view(self.visitors.read(version - 1, among=visits))
        new_visits_df = join_staged_table(
            visits.df, existing_visits, self.visitors.key, "left_anti"
        )
        counts_df = new_visits_df.groupBy(*self._supports.key).agg(
            expr("count(*) AS support")
        )
        self._supports.add_counts(version, stage(counts_df))
        watermark_day = max(watermark_day, staged_batch.metrics["first_open"])
        unexpired_df = new_visits_df.where(f"unix_date(visit_day) >= {watermark_day}")
        self.visitors.insert(version, unexpired_df, first_partition=watermark_day)

    def result(self) -> DataFrame:
        return self._supports.read()


class BusinessHeavyHitters(StreamJob):
    """Track businesses with at least ``share`` of all rows, using ``counters`` counters.

    Uses the mergeable Misra-Gries summary: add a batch's counts, then subtract the count ranked
    ``counters + 1`` from every counter. Regardless of arrival order, counts are never overestimated
    and are underestimated by at most ``1 / (counters + 1)`` of all rows.
    """

    _SCHEMA = "business_id STRING, estimated_rows BIGINT"

    def __init__(self, spark: SparkSession, job_dir: str, share: float, counters: int):
        super().__init__(spark, job_dir)
        if share * (counters + 1) <= 1:
            raise ValueError(f"{counters} counters cannot track a share of {share}")
        self._share = Fraction(str(share))
        self._counters = counters
        self.summaries = WriteOnceTableStore(spark, f"{job_dir}/summaries")

    def source(self, reader: DataStreamReader, landing_dir: str) -> DataFrame:
        return read_parquet_stream(reader, landing_dir, "business_id STRING").dropna()

    def apply(self, batch_df: DataFrame, version: int) -> None:
        input_df = batch_df.selectExpr(
            "business_id", "1L AS estimated_rows", "1L AS arrived"
        )
        previous_totals = {"seen": 0, "undercount": 0}
        if version:
            previous_totals = self.summaries.notes(str(version - 1))
            input_df = input_df.union(
                self.summaries.load(str(version - 1)).selectExpr("*", "0L")
            )
        counts = stage(
            input_df.groupBy("business_id").agg(
                expr("sum(estimated_rows) AS estimated_rows"),
                expr("sum(arrived) AS arrived"),
            ),
            arrived="coalesce(sum(arrived), 0)",
        )
        top_counts = stage(
            counts.df.orderBy(desc("estimated_rows")).limit(self._counters + 1),
            last="min(estimated_rows)",
        )
        decrement = (
            top_counts.metrics["last"] if top_counts.rows > self._counters else 0
        )
        summary_df = top_counts.df.selectExpr(
            "business_id", f"estimated_rows - {decrement} AS estimated_rows"
        )
        self.summaries.save(
            str(version),
            summary_df.where("estimated_rows > 0"),
            seen=previous_totals["seen"] + counts.metrics["arrived"],
            undercount=previous_totals["undercount"] + decrement,
        )

    def result(self) -> DataFrame:
        """Return every business that may have reached ``share``, with its ``estimated_rows``."""
        latest_version = max(self.summaries.names(), key=int, default=None)
        if latest_version is None:
            return create_literal_df(self.spark, [], self._SCHEMA)
        totals = self.summaries.notes(latest_version)
        threshold = math.ceil(self._share * totals["seen"]) - totals["undercount"]
        return self.summaries.load(latest_version).where(
            col("estimated_rows") >= threshold
        )
