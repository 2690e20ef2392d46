"""Two-pass (SON) itemset mining: chunk thresholds, candidate generation and reporting."""

from pyspark.sql import DataFrame, SparkSession

from basketweave.functions.itemsets import itemset_columns
from basketweave.functions.retail import customer_day_key
from basketweave.operators.son import (
    chunked,
    local_thresholds,
    sweep_chunk_counts,
    two_pass,
)
from basketweave.operators.supports import Share
from basketweave.plans import sql
from basketweave.plans.inputs import (
    CUSTOMER_DAY_KEY,
    DEFAULT_MIN_SUPPORT,
    load_user_baskets,
    load_customer_day_baskets,
    resolve_output_folder,
)
from basketweave.sources.report import Report

_LOCAL_THRESHOLD = "((FROM overall) * n + (FROM total) - 1) // (FROM total)"


def chunk_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split customer-day baskets into 16 chunks and scale the default minimum support to each."""
    baskets = load_customer_day_baskets(spark, data_dir)
    chunks = chunked(baskets, 16, customer_day_key(*CUSTOMER_DAY_KEY))
    thresholds = local_thresholds(chunks, DEFAULT_MIN_SUPPORT.of(baskets.count))
    return thresholds.df.withColumnRenamed("min_support", "local_threshold")


CHUNK_THRESHOLDS_SQL = f"""
WITH {sql.PURCHASE_BASKET_ITEMS_CTE}, overall AS (SELECT {sql.USUAL_THRESHOLD}::BIGINT FROM total)
SELECT chunk_id, n AS baskets, {_LOCAL_THRESHOLD} AS local_threshold
FROM (
    SELECT {sql.build_chunk_id_expr("basket_id", 16)} AS chunk_id, count(DISTINCT basket) AS n
    FROM cells GROUP BY ALL
)
"""


def son_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product itemsets frequent in any of 4 chunks and recount them to flag false positives."""
    baskets = load_customer_day_baskets(spark, data_dir)
    chunks = chunked(baskets, 4, customer_day_key(*CUSTOMER_DAY_KEY))
    candidates = two_pass(chunks, Share(one_in=500, at_least=12).of(baskets.count))
    return candidates.select(*itemset_columns(), "chunks", "support", "frequent")


SON_CANDIDATES_SQL = f"""
WITH RECURSIVE {sql.PURCHASE_BASKET_ITEMS_CTE},
overall AS (SELECT greatest(12, ceil(n / 500))::BIGINT FROM total),
{sql.build_frequent_itemsets_ctes(_LOCAL_THRESHOLD, "candidates", group=sql.build_chunk_id_expr("basket_id", 4))},
{sql.held("candidates")}
SELECT {sql.ITEMSET_COLUMNS}, chunks, support, support >= (FROM overall) AS frequent
FROM (SELECT items, count(*) AS chunks FROM candidates GROUP BY items)
JOIN (SELECT items, count(*) AS support FROM held GROUP BY items) USING (items)
"""


def chunk_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the candidates and false positives for 1, 2, 4 and 8 chunks.

    The minimum support is 0.5% of all baskets, with a floor of 40.
    """
    baskets = load_customer_day_baskets(spark, data_dir)
    min_support = Share(one_in=200, at_least=40).of(baskets.count)
    return sweep_chunk_counts(
        baskets, min_support, customer_day_key(*CUSTOMER_DAY_KEY), [2, 4, 8]
    )


CHUNK_COUNT_SWEEP_SQL = f"""
WITH RECURSIVE {sql.PURCHASE_BASKET_ITEMS_CTE},
overall AS (SELECT greatest(40, ceil(n / 200))::BIGINT FROM total),
copies AS (SELECT *, unnest([1, 2, 4, 8])::BIGINT AS chunks FROM cells),
split AS (SELECT *, [chunks, {sql.build_chunk_id_expr("basket_id", "chunks")}] AS chunk FROM copies),
{sql.build_frequent_itemsets_ctes(_LOCAL_THRESHOLD, "found", "split", group="chunk")}, {sql.build_frequent_itemsets_ctes("(FROM overall)")}
SELECT grp[1] AS chunks, count(DISTINCT items) AS candidates,
       candidates - (SELECT count(*) FROM frequent) AS false_positives
FROM found GROUP BY grp[1]
"""


def son_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the ``report`` of business itemsets mined in 2 chunks of users, and return its lines."""
    baskets = load_user_baskets(spark, data_dir)
    min_support = Share(one_in=1000, at_least=12).of(baskets.count)
    candidates = two_pass(chunked(baskets, 2, "user_id"), min_support)
    report = Report(candidates, candidates.where("frequent"))
    report.write(f"{resolve_output_folder(spark, output)}/report")
    return report.lines()


SON_REPORT_SQL = rf"""
WITH RECURSIVE {sql.USER_BASKET_ITEMS_CTE},
overall AS (SELECT greatest(12, ceil(n / 1000))::BIGINT FROM total),
{sql.build_frequent_itemsets_ctes(_LOCAL_THRESHOLD, "candidates", group=sql.build_chunk_id_expr("basket", 2))},
{sql.build_frequent_itemsets_ctes("(FROM overall)")},
entries AS (
    SELECT section, items,
           CASE WHEN len(items) = 1 THEN '''' || items[1] || ''''
                ELSE array_to_string(list_transform(
                    list_transform(items, lambda id: replace(id, '\', '\\')),
                    lambda id: CASE WHEN contains(id, '''') AND NOT contains(id, '"')
                                    THEN '"' || id || '"'
                                    ELSE '''' || replace(id, '''', '\''') || '''' END), ', ')
           END AS ids
    FROM (SELECT 0 AS section, items FROM candidates UNION SELECT 1, items FROM frequent)
),
sections AS (FROM (VALUES (0, 'Candidates:'), (1, 'Frequent Itemsets:')) v(section, heading)),
levels AS (
    SELECT section, len(items) AS size, string_agg('(' || ids || ')', ',' ORDER BY items) AS line
    FROM entries GROUP BY ALL
),
texts AS (
    SELECT section,
           heading || chr(10) || coalesce(string_agg(line, repeat(chr(10), 2) ORDER BY size), '')
               AS text
    FROM sections LEFT JOIN levels USING (section) GROUP BY section, heading
)
SELECT generate_subscripts(lines, 1) AS line_no, unnest(lines) AS report_line
FROM (
    SELECT string_split(string_agg(text, repeat(chr(10), 2) ORDER BY section), chr(10)) AS lines
    FROM texts
)
"""
