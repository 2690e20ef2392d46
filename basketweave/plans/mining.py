"""Frequent, top-k, maximal and closed itemset mining queries."""

from pyspark.sql import DataFrame, SparkSession

from basketweave import limits
from basketweave.functions.itemsets import itemset_columns
from basketweave.jobs.resumable import ResumableMining
from basketweave.operators.baskets import Baskets
from basketweave.operators.condensed import mine_closed, mine_maximal
from basketweave.operators.mining import mine
from basketweave.operators.supports import Share
from basketweave.operators.top_sets import mine_top_k
from basketweave.plans import sql
from basketweave.plans.inputs import (
    CUSTOMER_DAY_KEY,
    DEFAULT_MIN_SUPPORT,
    load_user_baskets,
    load_customer_day_baskets,
    flatten_supports,
    resolve_output_folder,
)
from basketweave.sources.tables import read_table, overwrite_table, get_table_path
from basketweave.staging import checkpoint_reliably, join_staged_table, stage


def frequent_itemsets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all frequent product itemsets to the ``itemsets`` table and return them."""
    itemsets = mine(load_customer_day_baskets(spark, data_dir), DEFAULT_MIN_SUPPORT)
    return flatten_supports(
        overwrite_table(itemsets, f"{resolve_output_folder(spark, output)}/itemsets")
    )


FREQUENT_ITEMSETS_SQL = f"""
WITH RECURSIVE {sql.PURCHASE_BASKET_ITEMS_CTE}, {sql.build_frequent_itemsets_ctes(sql.USUAL_THRESHOLD)}
SELECT {sql.ITEMSET_COLUMNS}, support FROM frequent
"""


def resumable_mining_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    steps_per_run: int = 2,
) -> DataFrame:
    """Mine product itemsets at 0.05% minimum support (at least 5 baskets) in resumable runs.

    Each run stops after ``steps_per_run`` steps and the next resumes from persisted state alone,
    simulating a scheduler that gives a long job a limited time slot.
    """
    input_path = get_table_path(data_dir, "purchases")
    output_folder = resolve_output_folder(spark, output)
    min_support = Share(one_in=2000, at_least=5)
    while True:
        job = ResumableMining(
            spark,
            input_path,
            CUSTOMER_DAY_KEY,
            "product_id",
            min_support,
            output_folder,
        )
        job.run(max(steps_per_run, 1))
        if (itemsets := job.published()) is not None:
            return flatten_supports(itemsets)


RESUMABLE_MINING_JOB_SQL = f"""
WITH RECURSIVE {sql.PURCHASE_BASKET_ITEMS_CTE}, {sql.build_frequent_itemsets_ctes("greatest(5, ceil(n / 2000))")}
SELECT {sql.ITEMSET_COLUMNS}, support FROM frequent
"""


def order_brand_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine the brand itemsets that appear in at least 0.4% of warehouse orders."""
    parts = read_table(spark, data_dir, "part").selectExpr(
        "p_partkey AS l_partkey", "p_brand"
    )
    parts = stage(parts, brands="approx_count_distinct(p_brand)")
    line_items = join_staged_table(
        read_table(spark, data_dir, "lineitem"), parts, ["l_partkey"]
    )
    has_few_brands = parts.metrics["brands"] <= limits.WIDE_BASKET_ITEMS // 2
    if not has_few_brands:
        # Detecting wide orders takes an extra pass, so checkpoint to avoid recomputing the join.
        line_items = checkpoint_reliably(line_items.select("l_orderkey", "p_brand"))
    orders = Baskets.from_rows(
        line_items, ["l_orderkey"], "p_brand", few_items=has_few_brands
    )
    return flatten_supports(mine(orders, Share(one_in=250)))


ORDER_BRAND_ITEMSETS_SQL = f"""
WITH RECURSIVE cells AS (
    SELECT DISTINCT l_orderkey AS basket, p_brand AS item
    FROM lineitem JOIN part ON p_partkey = l_partkey WHERE p_brand IS NOT NULL
),
{sql.build_frequent_itemsets_ctes("ceil(n / 250)")}
SELECT {sql.ITEMSET_COLUMNS}, support FROM frequent
"""


def top_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine the 100 most frequent itemsets of 3 or more products, without a support threshold."""
    ranked_itemsets = mine_top_k(
        load_customer_day_baskets(spark, data_dir), count=100, min_size=3
    )
    return ranked_itemsets.select("place", *itemset_columns(), "support")


# The support of the 100th-ranked triple of the top 200 products is a lower bound for the top 100.
TOP_ITEMSETS_SQL = f"""
WITH RECURSIVE {sql.PURCHASE_BASKET_ITEMS_CTE}, {sql.ITEM_COUNTS_CTE},
common AS (FROM cells SEMI JOIN (FROM singles ORDER BY support DESC, item LIMIT 200) USING (item)),
bound AS (
    SELECT count(*) AS support
    FROM common x JOIN common y USING (basket) JOIN common z USING (basket)
    WHERE x.item < y.item AND y.item < z.item
    GROUP BY x.item, y.item, z.item ORDER BY support DESC LIMIT 1 OFFSET 99
),
{sql.build_frequent_itemsets_ctes("coalesce((FROM bound), 1)")}
SELECT row_number() OVER (ORDER BY support DESC, len(items), items) AS place, {sql.ITEMSET_COLUMNS}, support
FROM frequent WHERE len(items) >= 3 QUALIFY place <= 100
"""


def maximal_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine the frequent product itemsets that have no frequent proper superset."""
    return flatten_supports(
        mine_maximal(load_customer_day_baskets(spark, data_dir), DEFAULT_MIN_SUPPORT)
    )


MAXIMAL_ITEMSETS_SQL = f"""
WITH RECURSIVE {sql.PURCHASE_BASKET_ITEMS_CTE}, {sql.build_frequent_itemsets_ctes(sql.USUAL_THRESHOLD)}, {sql.SUBSETS_CTE}
SELECT {sql.ITEMSET_COLUMNS}, support FROM frequent f ANTI JOIN parts ON part = f.items
"""


def closed_business_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine business itemsets with at least 6 users and no proper superset of equal support."""
    return flatten_supports(mine_closed(load_user_baskets(spark, data_dir), 6))


CLOSED_BUSINESS_SETS_SQL = f"""
WITH RECURSIVE {sql.USER_BASKET_ITEMS_CTE}, {sql.build_frequent_itemsets_ctes("6")}, {sql.SUBSETS_CTE}
SELECT {sql.ITEMSET_COLUMNS}, support
FROM frequent f ANTI JOIN parts p ON p.part = f.items AND p.support = f.support
"""
