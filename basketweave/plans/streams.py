"""Streaming jobs, backfilled from stored history and restarted between batches."""

from pyspark.sql import DataFrame, SparkSession

from basketweave.functions.itemsets import basket_columns, itemset_columns
from basketweave.operators.supports import Share
from basketweave.plans import sql
from basketweave.plans.files import RETAIL_LINES_CTE
from basketweave.plans.inputs import CUSTOMER_DAY_KEY, resolve_output_folder
from basketweave.sources.tables import read_table
from basketweave.streaming.job import PURCHASE_SCHEMA, VISIT_SCHEMA, StreamJob
from basketweave.streaming.replay import replay_files, replay_rows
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


def _replay_purchases(job: StreamJob, data_dir: str) -> DataFrame:
    return replay_rows(
        job, read_table(job.spark, data_dir, "purchases"), PURCHASE_SCHEMA
    )


def _replay_visits(job: StreamJob, data_dir: str) -> DataFrame:
    return replay_rows(job, read_table(job.spark, data_dir, "visits"), VISIT_SCHEMA)


def stream_retail_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the point-of-sale files and return the line count per distinct basket-product pair."""
    job = RetailIngest(spark, resolve_output_folder(spark, output))
    return replay_files(job, read_table(spark, data_dir, "till_lines"))


STREAM_RETAIL_INGEST_SQL = f"""
WITH {RETAIL_LINES_CTE} SELECT basket_id, product_id, count(*) AS line_count FROM sales GROUP BY ALL
"""


def stream_baskets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return customer-day baskets, including late data, and when each last gained a product."""
    baskets = _replay_purchases(
        BasketAssembly(spark, resolve_output_folder(spark, output)), data_dir
    )
    return baskets.select(*CUSTOMER_DAY_KEY, *basket_columns(), "changed_at")


STREAM_BASKETS_SQL = f"""
WITH {sql.PURCHASE_BASKET_ITEMS_CTE}
SELECT sold_on, customer_id, string_agg(item, ',' ORDER BY item) AS basket,
       count(*) AS basket_size, max(arrived_at) AS changed_at
FROM cells GROUP BY sold_on, customer_id
"""


def stream_window_pairs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the frequent product pairs in each sliding seven-day window.

    The minimum support is 0.5% of the window's baskets, with a floor of 5.
    """
    job = WindowPairs(
        spark,
        resolve_output_folder(spark, output),
        Share(one_in=200, at_least=5),
        days=7,
    )
    return _replay_purchases(job, data_dir)


STREAM_WINDOW_PAIRS_SQL = f"""
WITH {sql.PURCHASE_BASKET_ITEMS_CTE},
windowed AS (SELECT basket, item, sold_on - unnest(range(7))::INT AS window_start FROM cells)
SELECT window_start, x.item AS product_a, y.item AS product_b, count(*) AS support, window_baskets
FROM windowed x JOIN windowed y USING (window_start, basket)
JOIN (SELECT window_start, count(DISTINCT basket) AS window_baskets FROM windowed GROUP BY ALL)
    USING (window_start)
WHERE x.item < y.item
GROUP BY ALL HAVING support >= greatest(5, ceil(window_baskets / 200))
"""


def stream_watchlist_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit one alert per watchlist itemset and basket, at the arrival that completes the match."""
    watchlist = read_table(spark, data_dir, "watchlist")
    job = WatchlistAlerts(spark, resolve_output_folder(spark, output), watchlist)
    return _replay_purchases(job, data_dir)


STREAM_WATCHLIST_ALERTS_SQL = f"""
WITH {sql.PURCHASE_BASKET_ITEMS_CTE}, {sql.build_item_lists_cte("watchlist", "product_ids")}, {sql.held("lists")}
SELECT set_id, sold_on, customer_id, max(arrived_at) AS completed_at
FROM (
    SELECT set_id, basket, unnest(items) AS item FROM lists JOIN held USING (items)
    WHERE len(items) >= 2
)
JOIN cells USING (basket, item) GROUP BY ALL
"""


def stream_business_sets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return business itemsets visited by at least 10 users, and when each reached that support."""
    job = FrequentBusinessSets(
        spark, resolve_output_folder(spark, output), min_support=10
    )
    return _replay_visits(job, data_dir).select(
        *itemset_columns(), "support", "frequent_at"
    )


STREAM_BUSINESS_SETS_SQL = f"""
WITH RECURSIVE {sql.USER_BASKET_ITEMS_CTE}, {sql.build_frequent_itemsets_ctes("10")},
completions AS (
    SELECT items, basket, max(arrived_at) AS completed_at
    FROM (SELECT items, basket, unnest(items) AS item FROM frequent_hits)
    JOIN cells USING (basket, item) GROUP BY ALL
)
SELECT {sql.ITEMSET_COLUMNS}, count(*) AS support, list_sort(list(completed_at))[10] AS frequent_at
FROM completions GROUP BY items
"""


def stream_timely_supports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count distinct visitors per day and business, dropping rows that arrive over 24 hours late."""
    return _replay_visits(
        OnTimeVisitorCounts(spark, resolve_output_folder(spark, output), hours=24),
        data_dir,
    )


STREAM_TIMELY_SUPPORTS_SQL = """
SELECT visited_at::DATE AS visit_day, business_id, count(DISTINCT user_id) AS support
FROM visits
WHERE user_id IS NOT NULL AND business_id IS NOT NULL
  AND received_at <= visited_at + INTERVAL 24 HOURS
GROUP BY ALL
"""


def stream_heavy_businesses(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the heavy hitters: businesses with at least 0.5% of all visit rows.

    Counts are approximate, with an error of at most 0.1% of the total row count.
    """
    job = BusinessHeavyHitters(
        spark, resolve_output_folder(spark, output), share=0.005, counters=2000
    )
    return _replay_visits(job, data_dir)
