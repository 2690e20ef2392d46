"""Streaming jobs over retail sales.

Sales must be counted however late they arrive, so a watermark cannot be used to evict state. These
jobs keep their state in tables instead of executor memory, and each micro-batch reads only the
affected partitions.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, struct
from pyspark.sql.streaming import DataStreamReader

from basketweave import limits
from basketweave.jobs.cell_store import create_purchase_store
from basketweave.operators.baskets import Baskets
from basketweave.operators.containment import as_itemsets, containing
from basketweave.operators.pair_changes import compute_pair_deltas
from basketweave.operators.supports import Share
from basketweave.operators.windows import (
    compute_daily_deltas,
    frequent_window_items,
    frequent_window_pairs,
    window_days,
    window_starts,
)
from basketweave.sources.durable import AppendOnlyTable, KeyedTable
from basketweave.sources.lines import get_rejected_lines, scan_lines
from basketweave.sources.partitioning import by_days, by_hash
from basketweave.sources.retail_files import (
    validate_scanned_retail_lines,
    get_valid_sales,
)
from basketweave.staging import StagedTable, join_staged_table, stage
from basketweave.streaming.job import PURCHASE_SCHEMA, StreamJob, read_parquet_stream


class RetailIngest(StreamJob):
    """Ingest raw retail files into a table of distinct basket-product pairs with ``line_count``.

    Invalid lines are written to ``rejects`` and do not fail the stream.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.rejects = AppendOnlyTable(
            spark,
            f"{folder}/rejects",
            "file_name STRING, line_no BIGINT, reason STRING, raw_line STRING",
        )
        self._pairs = KeyedTable(
            spark,
            f"{folder}/pairs",
            "basket_id STRING, product_id STRING, line_count BIGINT",
            ["basket_id", "product_id"],
            # Basket IDs are prefixed with the date, so a daily file maps to a single bucket.
            by_hash("basket_id", prefix=len("MM/DD/YY")),
        )

    def source(self, reader: DataStreamReader, landing_dir: str) -> DataFrame:
        return scan_lines(reader, landing_dir)

    def apply(self, batch_df: DataFrame, version: int) -> None:
        validated_df = validate_scanned_retail_lines(batch_df)
        self.rejects.append(version, get_rejected_lines(validated_df))
        grouped_sales = get_valid_sales(validated_df).groupBy(*self._pairs.key)
        self._pairs.add_counts(
            version, stage(grouped_sales.agg(expr("count(*) AS line_count")))
        )

    def result(self) -> DataFrame:
        return self._pairs.read()


class _PurchaseJob(StreamJob):
    """Base class for jobs that read typed retail rows and store a basket per customer and day."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._cells = create_purchase_store(spark, f"{folder}/cells")

    def source(self, reader: DataStreamReader, landing_dir: str) -> DataFrame:
        return read_parquet_stream(reader, landing_dir, PURCHASE_SCHEMA)


class BasketAssembly(_PurchaseJob):
    """Maintain a table of baskets with ``items`` and ``changed_at`` (when one was last added)."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._baskets = KeyedTable(
            spark,
            f"{folder}/baskets",
            "sold_on DATE, customer_id BIGINT, items ARRAY<STRING>, changed_at TIMESTAMP_NTZ",
            self._cells.key,
            by_days("sold_on"),
        )

    def apply(self, batch_df: DataFrame, version: int) -> None:
        basket_items_df = self._cells.absorb(batch_df, version).df
        baskets_df = basket_items_df.groupBy(*self._cells.key).agg(
            expr("sort_array(collect_list(item)) AS items"),
            expr("max(arrived_at) AS changed_at"),
            expr("some(is_changed) AS is_changed"),
        )
        self._baskets.merge(version, baskets_df.where("is_changed"))

    def result(self) -> DataFrame:
        return self._baskets.read()


class WatchlistAlerts(_PurchaseJob):
    """Append one alert per watched itemset and basket in the batch that completes the itemset.

    ``watchlist`` has ``set_id`` and ``product_ids`` columns. Itemsets with fewer than two products
    are ignored.
    """

    def __init__(self, spark: SparkSession, folder: str, watchlist: DataFrame):
        super().__init__(spark, folder)
        itemsets_df = as_itemsets(
            watchlist.select("set_id", "product_ids"), "product_ids"
        )
        self._watched = stage(itemsets_df.where("size(items) >= 2"))
        self._alerts = AppendOnlyTable(
            spark,
            f"{folder}/alerts",
            "set_id BIGINT, sold_on DATE, customer_id BIGINT, completed_at TIMESTAMP_NTZ",
        )

    def apply(self, batch_df: DataFrame, version: int) -> None:
        watchlist = self._watched
        watched_products = watchlist.view(
            watchlist.df.selectExpr("explode(items) AS product_id").distinct()
        )
        basket_items = self._cells.absorb(
            join_staged_table(batch_df, watched_products, ["product_id"], "left_semi"),
            version,
        )
        arrivals_df = basket_items.df.withColumn(
            "arrival", struct("arrived_at", "is_new")
        )
        baskets = Baskets.from_rows(
            arrivals_df, self._cells.key, "item", value="arrival"
        )
        new_matches_df = (
            containing(baskets, watchlist.df.select("items"))
            .where("array_contains(values.is_new, true)")
            .withColumn("completed_at", expr("array_max(values.arrived_at)"))
        )
        self._alerts.append(
            version, join_staged_table(new_matches_df, watchlist, ["items"])
        )

    def result(self) -> DataFrame:
        return self._alerts.read()


class WindowPairs(_PurchaseJob):
    """Maintain frequent product pairs over windows of ``days`` days that slide by one day.

    Each micro-batch generates pairs only for newly added basket items, appends the deltas to the
    daily counts and re-aggregates the affected windows. It can also raise a window's support
    threshold, so pairs may be deleted. Wide baskets are tracked separately from the daily counts,
    and their exact contribution is added during aggregation.

    A product's pairs are counted for a day only once it has been frequent in a window containing
    that day. The batch in which that happens also backfills its pairs from the day's stored
    baskets, so support is never undercounted.
    """

    def __init__(
        self, spark: SparkSession, folder: str, min_support: Share, days: int = 7
    ):
        super().__init__(spark, folder)
        self._min_support = min_support
        self._days = days
        counts_schema = "sold_on DATE, first STRING, second STRING, support BIGINT"
        self._totals = AppendOnlyTable(
            spark, f"{folder}/daily", counts_schema, by_days("sold_on")
        )
        self.daily = AppendOnlyTable(
            spark, f"{folder}/daily_pairs", counts_schema, by_days("sold_on")
        )
        self._paired = AppendOnlyTable(
            spark, f"{folder}/paired", "sold_on DATE, item STRING", by_days("sold_on")
        )
        self._wide = AppendOnlyTable(
            spark,
            f"{folder}/wide",
            "sold_on DATE, customer_id BIGINT",
            by_days("sold_on"),
        )
        self._pairs = KeyedTable(
            spark,
            f"{folder}/pairs",
            "window_start DATE, product_a STRING, product_b STRING, support BIGINT,"
            " window_baskets BIGINT",
            ["window_start", "product_a", "product_b"],
            by_days("window_start"),
        )

    def apply(self, batch_df: DataFrame, version: int) -> None:
        basket_items_df = self._cells.absorb(batch_df, version).df
        window_start = window_starts("sold_on", self._days).alias("window_start")
        affected_windows = stage(
            basket_items_df.where("is_new").select(window_start).distinct()
        )
        if not affected_windows.rows:
            return
        dates = stage(
            affected_windows.df.select(
                window_days(self._days).alias("sold_on")
            ).distinct()
        )
        wide_keys = self._wide_keys(basket_items_df, dates, version)
        basket_key = self._cells.key
        wide_baskets = Baskets.only_wide(
            self._cells.read(version, among=wide_keys.select(*basket_key)), basket_key
        )
        self._totals.append(
            version,
            compute_daily_deltas(
                self._counted(basket_items_df, wide_keys), basket_key, "sold_on"
            ),
        )
        totals_df = self._totals.read(version, among=dates)
        frequent_items, thresholds = frequent_window_items(
            totals_df,
            wide_baskets,
            "sold_on",
            self._days,
            affected_windows,
            self._min_support,
        )
        self._count_pairs(basket_items_df, wide_keys, frequent_items, dates, version)
        pairs_df = frequent_window_pairs(
            self.daily.read(version, among=dates),
            wide_baskets,
            "sold_on",
            self._days,
            frequent_items,
            thresholds,
        )
        column_mapping = {
            "item_a": "product_a",
            "item_b": "product_b",
            "baskets": "window_baskets",
        }
        stale_pairs_df = self._pairs.read(version - 1, among=affected_windows)
        self._pairs.restate(
            version, pairs_df.withColumnsRenamed(column_mapping), stale_pairs_df
        )

    def result(self) -> DataFrame:
        return self._pairs.read()

    def _wide_keys(
        self, basket_items_df: DataFrame, dates: StagedTable, version: int
    ) -> StagedTable:
        """Record newly wide baskets and return the keys of all wide baskets on ``dates``.

        ``was_wide`` flags baskets that were already wide before this batch.
        """
        basket_key = self._cells.key
        existing_df = self._wide.read(version - 1, among=dates).withColumn(
            "was_wide", lit(True)
        )
        over_limit_df = (
            basket_items_df.groupBy(*basket_key)
            .count()
            .where(col("count") > limits.WIDE_BASKET_ITEMS)
        )
        wide_keys = existing_df.union(
            over_limit_df.select(*basket_key, lit(False))
        ).groupBy(*basket_key)
        wide_keys = stage(
            wide_keys.agg(expr("some(was_wide) AS was_wide")),
            new="count_if(NOT was_wide)",
        )
        if wide_keys.metrics["new"]:
            self._wide.append(version, wide_keys.df.where("NOT was_wide"))
        return wide_keys

    def _counted(self, basket_items_df: DataFrame, wide_keys: StagedTable) -> DataFrame:
        """Flag whether each item is in the daily counts ``before`` and ``after`` this batch.

        A basket is treated as empty starting with the batch in which it becomes wide.
        """
        return join_staged_table(
            basket_items_df, wide_keys, self._cells.key, "left"
        ).selectExpr(
            *self._cells.key,
            "item",
            "NOT is_new AND was_wide IS NOT TRUE AS before",
            "was_wide IS NULL AS after",
        )

    def _count_pairs(
        self,
        basket_items_df: DataFrame,
        wide_keys: StagedTable,
        frequent_items: StagedTable,
        dates: StagedTable,
        version: int,
    ) -> None:
        """Update the daily pair counts, backfilling any ``frequent_items`` not yet tracked."""
        join_keys = ["sold_on", "item"]
        existing_df = self._paired.read(version - 1, among=dates).withColumn(
            "was_paired", lit(True)
        )
        required_df = frequent_items.df.select(
            window_days(self._days).alias("sold_on"), "item", lit(False)
        )
        tracked_items = (
            existing_df.union(required_df)
            .groupBy(*join_keys)
            .agg(expr("some(was_paired) AS was_paired"))
        )
        tracked_items = stage(tracked_items, new="count_if(NOT was_paired)")
        if tracked_items.metrics["new"]:
            newly_tracked_df = tracked_items.df.where("NOT was_paired")
            self._paired.append(version, newly_tracked_df)
            backfill_dates = stage(newly_tracked_df.select("sold_on").distinct())
            basket_item_key = [*self._cells.key, "item"]
            non_backfill_df = join_staged_table(
                basket_items_df.where("NOT is_new"),
                backfill_dates,
                ["sold_on"],
                "left_anti",
            )
            basket_items_df = (
                basket_items_df.where("is_new")
                .select(*basket_item_key, "is_new")
                .union(non_backfill_df.select(*basket_item_key, "is_new"))
                .union(
                    self._cells.read(version - 1, among=backfill_dates).select(
                        *basket_item_key, lit(False)
                    )
                )
            )
        flagged_df = join_staged_table(
            self._counted(basket_items_df, wide_keys), tracked_items, join_keys
        )
        flagged_df = flagged_df.withColumn("before", expr("before AND was_paired"))
        self.daily.append(
            version, compute_pair_deltas(flagged_df, self._cells.key, ["sold_on"])
        )
