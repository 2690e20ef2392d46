"""Itemset mining over visits grouped by session or by business and day."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr

from basketweave.functions.itemsets import (
    itemset_to_string,
    itemset_columns,
    itemset_size,
)
from basketweave.operators.baskets import Baskets
from basketweave.operators.condensed import mine_maximal
from basketweave.operators.containment import containing
from basketweave.operators.mining import mine
from basketweave.operators.sequences import with_sessions
from basketweave.operators.supports import Measure
from basketweave.plans import sql
from basketweave.sources.tables import read_table
from basketweave.staging import checkpoint_reliably

_TIMESTAMPED_VISITS_CTE = """
timed AS (
    SELECT DISTINCT user_id, business_id, visited_at FROM visits
    WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND visited_at IS NOT NULL
)
"""


def _read_timestamped_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    visits = read_table(spark, data_dir, "visits")
    return visits.select("user_id", "business_id", "visited_at").dropna()


def outing_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine sets of businesses visited together in at least 5 sessions (outings).

    A session ends after more than 3 hours of inactivity.
    """
    session_gap = timedelta(hours=3)
    visits = with_sessions(
        _read_timestamped_visits(spark, data_dir), "user_id", "visited_at", session_gap
    )
    visits = checkpoint_reliably(visits.drop("visited_at"))
    session_baskets = Baskets.from_rows(
        visits, ["user_id", "session"], "business_id"
    ).larger_than(1)
    itemsets = mine(session_baskets, 5).where("size(items) >= 2")
    return (
        containing(session_baskets, itemsets)
        .groupBy("items", "support")
        .agg(count_distinct("user_id").alias("user_count"))
        .select(*itemset_columns(), "support", "user_count")
    )


OUTING_ITEMSETS_SQL = f"""
WITH RECURSIVE {_TIMESTAMPED_VISITS_CTE},
breaks AS (
    SELECT *, visited_at > lag(visited_at) OVER (PARTITION BY user_id ORDER BY visited_at)
              + INTERVAL 3 HOURS AS after_break
    FROM timed
),
cells AS (
    SELECT DISTINCT business_id AS item, struct_pack(
        user_id,
        outing := count(*) FILTER (after_break) OVER (PARTITION BY user_id ORDER BY visited_at)
    ) AS basket
    FROM breaks
),
{sql.build_frequent_itemsets_ctes("5")}
SELECT {sql.ITEMSET_COLUMNS}, count(*) AS support, count(DISTINCT basket.user_id) AS user_count
FROM frequent_hits WHERE len(items) >= 2 GROUP BY items
"""


def lockstep_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine maximal user groups that visited the same business on the same day at least 6 times."""
    visits = _read_timestamped_visits(spark, data_dir).withColumn(
        "day", expr("date(visited_at)")
    )
    business_day_baskets = Baskets.from_rows(
        visits, ["business_id", "day"], "user_id"
    ).larger_than(1)
    date_measures = [
        Measure("first_day", col("day"), F.min),
        Measure("last_day", col("day"), F.max),
    ]
    groups = mine_maximal(business_day_baskets, 6, date_measures).where(
        "size(items) >= 2"
    )
    return groups.select(
        itemset_to_string("items").alias("members"),
        itemset_size("items").alias("group_size"),
        col("support").alias("occasions"),
        "first_day",
        "last_day",
    )


LOCKSTEP_GROUPS_SQL = f"""
WITH RECURSIVE {_TIMESTAMPED_VISITS_CTE},
cells AS (
    SELECT DISTINCT struct_pack(business_id, day := visited_at::DATE) AS basket, user_id AS item
    FROM timed
),
{sql.build_frequent_itemsets_ctes("6")}, {sql.SUBSETS_CTE}
SELECT array_to_string(items, ',') AS members, len(items) AS group_size, count(*) AS occasions,
       min(basket.day) AS first_day, max(basket.day) AS last_day
FROM frequent_hits h ANTI JOIN parts ON part = h.items
WHERE len(items) >= 2 GROUP BY items
"""
