"""Audits of archived reports, re-identification risk and basket typicality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, expr

from basketweave.functions.itemsets import itemset_to_string, itemset_columns
from basketweave.jobs.audit import audit_reports
from basketweave.operators import identifying
from basketweave.operators.containment import containing
from basketweave.operators.mining import mine
from basketweave.plans import sql
from basketweave.plans.inputs import (
    CUSTOMER_DAY_KEY,
    DEFAULT_MIN_SUPPORT,
    load_user_baskets,
    load_customer_day_baskets,
    resolve_output_folder,
    restore_archived_files,
)
from basketweave.staging import stage


def report_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return itemsets in archived reports whose support has since dropped below or reached 6 users."""
    input_dir = restore_archived_files(spark, data_dir, "report_lines")
    output_dir = resolve_output_folder(spark, output)
    findings = audit_reports(
        load_user_baskets(spark, data_dir), 6, input_dir, output_dir
    )
    return findings.select("file_name", *itemset_columns(), "support", "finding")


_STRING_LITERAL_PATTERN = r"""(''([^'',\\]|\\[^,])*''|"([^",\\]|\\[^,])*")"""

REPORT_AUDIT_SQL = rf"""
WITH {sql.USER_BASKET_ITEMS_CTE},
lines AS (
    SELECT *, raw_line IN ('Candidates:', 'Frequent Itemsets:') AS is_heading,
           last_value(if(is_heading, raw_line, NULL) IGNORE NULLS)
               OVER (PARTITION BY file_name ORDER BY line_no) AS heading
    FROM report_lines
),
written AS (
    SELECT file_name, heading,
           string_split(unnest(string_split(raw_line[2:-2], '),(')), ', ') AS ids
    FROM lines WHERE heading IS NOT NULL
    AND regexp_full_match(raw_line || ',', '(\((''[^,]*''|{_STRING_LITERAL_PATTERN}(, {_STRING_LITERAL_PATTERN})+)\),)+')
),
claims AS (
    SELECT file_name, bool_or(heading != 'Candidates:') AS was_frequent,
           list_sort(list_distinct([
               if(len(ids) = 1, id[2:-2], regexp_replace(id[2:-2], '\\(.)', '\1', 'g'))
               FOR id IN ids
           ])) AS items
    FROM written GROUP BY file_name, items
),
{sql.held("claims")}
SELECT file_name, {sql.ITEMSET_COLUMNS}, coalesce(n, 0) AS support,
       if(was_frequent, 'no_longer_frequent', 'now_frequent') AS finding
FROM claims LEFT JOIN (SELECT items, count(*) AS n FROM held GROUP BY items) USING (items)
WHERE was_frequent != (support >= 6)
"""


def identifying_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the smallest set of visited businesses that uniquely identifies each user, if any."""
    itemsets = identifying.find_identifying_sets(load_user_baskets(spark, data_dir))
    set_size = array_size("items").cast("long").alias("set_size")
    return itemsets.select(
        "user_id",
        "basket_size",
        "crowd",
        itemset_to_string("items").alias("itemset"),
        set_size,
    )


def basket_typicality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the frequent itemsets in each basket and compute their share of the total support.

    A low ``typicality`` indicates an outlier.
    """
    baskets = load_customer_day_baskets(spark, data_dir)
    frequent = stage(
        mine(baskets, DEFAULT_MIN_SUPPORT), total="coalesce(sum(support), 1)"
    )
    matches = containing(baskets, frequent.df).select(*CUSTOMER_DAY_KEY, "support")
    return (
        matches.unionByName(baskets.sizes(), allowMissingColumns=True)
        .groupBy(*CUSTOMER_DAY_KEY)
        .agg(
            expr("max(basket_size) AS basket_size"),
            expr("count(support) AS sets_held"),
            expr(
                f"coalesce(sum(support), 0) / {frequent.metrics['total']} AS typicality"
            ),
        )
    )


BASKET_TYPICALITY_SQL = f"""
WITH RECURSIVE {sql.PURCHASE_BASKET_ITEMS_CTE}, {sql.build_frequent_itemsets_ctes(sql.USUAL_THRESHOLD)},
scored AS (
    SELECT basket, count(*) AS sets_held,
           sum(f.support) / (SELECT sum(support) FROM frequent) AS share
    FROM frequent_hits JOIN frequent f USING (items) GROUP BY basket
)
SELECT sold_on, customer_id, count(*) AS basket_size, coalesce(max(sets_held), 0) AS sets_held,
       coalesce(max(share), 0) AS typicality
FROM cells LEFT JOIN scored USING (basket) GROUP BY sold_on, customer_id
"""
