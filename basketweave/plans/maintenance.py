"""Initial loads and incremental updates of persisted tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from basketweave.functions.itemsets import itemset_to_string, basket_columns
from basketweave.jobs.edits import UserBasketTable
from basketweave.jobs.incremental import IncrementalItemsets
from basketweave.jobs.pair_supports import PairSupportTable
from basketweave.plans import sql
from basketweave.plans.inputs import (
    CUTOFF_DAY,
    DEFAULT_MIN_SUPPORT,
    resolve_output_folder,
)
from basketweave.sources.tables import read_table
from basketweave.streaming.replay import split_by_arrival

# ``edited`` keeps each initial or added (user, business) pair with no later remove or erase edit.
_EDITED_BASKETS_CTES = f"""
{sql.USER_BASKET_ITEMS_CTE},
added AS (
    SELECT user_id AS basket, business_id AS item, edited_at, edit_id FROM visit_edits
    WHERE edit_kind = 'add' AND user_id IS NOT NULL AND business_id IS NOT NULL
    UNION ALL SELECT basket, item, TIMESTAMP '-infinity', 0 FROM cells
),
edited AS (
    SELECT DISTINCT basket, item FROM added a
    WHERE NOT EXISTS (
        FROM visit_edits e
        WHERE e.user_id = a.basket AND (e.edited_at, e.edit_id) > (a.edited_at, a.edit_id)
          AND (e.edit_kind = 'erase' OR (e.edit_kind = 'remove' AND e.business_id = a.item))
    )
)
"""


def visit_baskets_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None, batches: int = 3
) -> DataFrame:
    """Merge the edit feed into the user basket table in batches and return each user's basket."""
    table = UserBasketTable(spark, resolve_output_folder(spark, output))
    table.load(read_table(spark, data_dir, "visits"))
    edit_batches = split_by_arrival(read_table(spark, data_dir, "visit_edits"), batches)
    for version, edits in enumerate(edit_batches, start=1):
        table.merge(edits, version)
    return table.read().select("user_id", *basket_columns())


VISIT_BASKETS_UPSERT_SQL = f"""
WITH {_EDITED_BASKETS_CTES}
SELECT e.basket AS user_id, string_agg(item, ',' ORDER BY item) AS basket, count(*) AS basket_size
FROM edited e GROUP BY e.basket
"""


def pair_supports_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the visit edits and return the business pairs whose support changed.

    Only pairs shared by at least 5 users before or after the merge are included.
    """
    table = PairSupportTable(spark, resolve_output_folder(spark, output))
    table.load(read_table(spark, data_dir, "visits"))
    table.merge(read_table(spark, data_dir, "visit_edits"), version=1)
    changed_pairs = table.compare(before=0, after=1, min_support=5)
    return changed_pairs.withColumnsRenamed(
        {"first": "business_a", "second": "business_b"}
    )


PAIR_SUPPORTS_MERGE_SQL = f"""
WITH {_EDITED_BASKETS_CTES},
states AS (SELECT basket, item, false AS late FROM cells UNION ALL SELECT *, true FROM edited)
SELECT x.item AS business_a, y.item AS business_b,
       count(*) FILTER (NOT late) AS support_before, count(*) FILTER (late) AS support_after,
       CASE WHEN support_before < 5 THEN 'entered' WHEN support_after < 5 THEN 'left'
            ELSE 'changed' END AS status
FROM states x JOIN states y USING (basket, late) WHERE x.item < y.item
GROUP BY x.item, y.item
HAVING support_before <> support_after AND greatest(support_before, support_after) >= 5
"""


def incremental_itemsets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare frequent itemsets before and after adding the rows received since the cutoff day."""
    purchases = read_table(spark, data_dir, "purchases")
    is_initial_load = expr("date(received_at)") < CUTOFF_DAY
    table = IncrementalItemsets(
        spark, resolve_output_folder(spark, output), DEFAULT_MIN_SUPPORT
    )
    table.update(purchases.where(is_initial_load), version=0)
    return table.update(purchases.where(~is_initial_load), version=1).select(
        itemset_to_string("items").alias("itemset"),
        "support_before",
        "support_after",
        "status",
    )


INCREMENTAL_ITEMSETS_SQL = f"""
WITH RECURSIVE {sql.PURCHASE_BASKET_ITEMS_CTE},
first_load AS (FROM cells WHERE arrived_at < '{CUTOFF_DAY}'),
{sql.build_frequent_itemsets_ctes(sql.USUAL_THRESHOLD, "earlier", "first_load")},
{sql.build_frequent_itemsets_ctes(sql.USUAL_THRESHOLD, "later")},
statuses AS (
    SELECT items, CASE WHEN e.support IS NULL THEN 'entered' WHEN l.support IS NULL THEN 'left'
                       ELSE 'kept' END AS status
    FROM earlier e FULL JOIN later l USING (items)
),
states AS (
    SELECT struct_pack(basket, late := false) AS basket, item FROM first_load
    UNION ALL SELECT struct_pack(basket, late := true), item FROM cells
),
{sql.held("statuses", "states")}
SELECT array_to_string(items, ',') AS itemset, count(*) FILTER (NOT basket.late) AS support_before,
       count(*) FILTER (basket.late) AS support_after, status
FROM statuses JOIN held USING (items) GROUP BY items, status
"""
