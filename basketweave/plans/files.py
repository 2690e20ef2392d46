"""File-based jobs, run on the files archived in the ``review_lines`` and ``till_lines`` tables."""

from pyspark.sql import DataFrame, SparkSession

from basketweave.jobs.reports import (
    Orientation,
    export_retail_pairs,
    run_pair_job,
    run_retail_job,
)
from basketweave.operators.supports import Share
from basketweave.plans import sql
from basketweave.plans.inputs import (
    flatten_supports,
    resolve_output_folder,
    restore_archived_files,
)
from basketweave.sources.lines import quarantine_rejected_lines
from basketweave.sources.pair_files import validate_pair_lines, get_valid_pairs
from basketweave.sources.retail_files import validate_retail_lines
from basketweave.sources.tables import read_table, overwrite_table

_PAIR_LINES_CTE = """
pair_lines AS (
    SELECT file_name, l.line_no,
           CASE WHEN l.raw_line = h.raw_line THEN 'header'
                WHEN contains(l.raw_line, ',') THEN 'pair' ELSE 'rejected' END AS status,
           CASE WHEN status = 'pair' THEN split_part(l.raw_line, ',', 1) END AS user_id,
           CASE WHEN status = 'pair' THEN split_part(l.raw_line, ',', 2) END AS business_id
    FROM review_lines l LEFT JOIN (FROM review_lines WHERE line_no = 1) h USING (file_name)
)
"""

RETAIL_LINES_CTE = """
retail_lines AS (
    SELECT file_name, line_no, raw_line,
           list_transform(string_split(raw_line, ','), lambda field: trim(field, '"')) AS fields,
           string_split(fields[1], '/') AS parts,
           CASE WHEN len(parts) <> 3 THEN 'bad_date'
                WHEN len(fields) < 2 THEN 'short_row'
                WHEN NOT regexp_full_match(fields[2], ' *[+-]?[0-9]+ *') THEN 'bad_customer'
                WHEN len(fields) < 6 THEN 'short_row'
                WHEN NOT regexp_full_match(fields[6], ' *[+-]?[0-9]+ *') THEN 'bad_product'
           END AS reason
    FROM till_lines WHERE line_no > 1
),
sales AS (
    SELECT repeat('0', 2 - length(parts[1])) || parts[1] || '/'
           || repeat('0', 2 - length(parts[2])) || parts[2] || '/'
           || right(parts[3], 2) || '-' || numbers[2] AS basket_id,
           coalesce(nullif(numbers[6], ''), '0') AS product_id
    FROM (
        SELECT parts, list_transform(fields, lambda field: rtrim(
                   regexp_replace(trim(field, ' '), '^[+]?(-?)0*', '\\1'), '-')) AS numbers
        FROM retail_lines WHERE reason IS NULL
    )
)
"""


def business_sets_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report business itemsets shared by at least 0.1% of users, with a minimum of 10 users."""
    input_dir = restore_archived_files(spark, data_dir, "review_lines")
    min_support = Share(one_in=1000, at_least=10)
    output_dir = resolve_output_folder(spark, output)
    return flatten_supports(
        run_pair_job(spark, Orientation.BY_USER, min_support, input_dir, output_dir)
    )


BUSINESS_SETS_JOB_SQL = f"""
WITH RECURSIVE {_PAIR_LINES_CTE},
cells AS (
    SELECT DISTINCT user_id AS basket, business_id AS item FROM pair_lines WHERE status = 'pair'
),
{sql.build_frequent_itemsets_ctes("greatest(10, ceil(n / 1000))")}
SELECT {sql.ITEMSET_COLUMNS}, support FROM frequent
"""


def user_sets_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report the sets of users that share at least 9 businesses."""
    input_dir = restore_archived_files(spark, data_dir, "review_lines")
    output_dir = resolve_output_folder(spark, output)
    return flatten_supports(
        run_pair_job(spark, Orientation.BY_BUSINESS, 9, input_dir, output_dir)
    )


USER_SETS_JOB_SQL = f"""
WITH RECURSIVE {_PAIR_LINES_CTE},
cells AS (
    SELECT DISTINCT business_id AS basket, user_id AS item FROM pair_lines WHERE status = 'pair'
),
{sql.build_frequent_itemsets_ctes("9")}
SELECT {sql.ITEMSET_COLUMNS}, support FROM frequent
"""


def retail_sets_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report frequent product itemsets among baskets with more than 5 products.

    The support threshold is 0.5% of those baskets, with a minimum of 5.
    """
    input_dir = restore_archived_files(spark, data_dir, "till_lines")
    min_support = Share(one_in=200, at_least=5)
    return flatten_supports(
        run_retail_job(
            spark, 5, min_support, input_dir, resolve_output_folder(spark, output)
        )
    )


RETAIL_SETS_JOB_SQL = f"""
WITH RECURSIVE {RETAIL_LINES_CTE},
cells AS (
    FROM (SELECT DISTINCT basket_id AS basket, product_id AS item FROM sales)
    QUALIFY count(*) OVER (PARTITION BY basket) > 5
),
{sql.build_frequent_itemsets_ctes("greatest(5, ceil(n / 200))")}
SELECT {sql.ITEMSET_COLUMNS}, support FROM frequent
"""


def review_pairs_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the ``pairs`` and ``rejects`` tables, and return the validation status of each line."""
    output_dir = resolve_output_folder(spark, output)
    validated_lines = validate_pair_lines(read_table(spark, data_dir, "review_lines"))
    overwrite_table(get_valid_pairs(validated_lines), f"{output_dir}/pairs")
    quarantine_rejected_lines(validated_lines, f"{output_dir}/rejects")
    return validated_lines.select(
        "file_name", "line_no", "status", "user_id", "business_id"
    )


REVIEW_PAIRS_LOAD_SQL = f"WITH {_PAIR_LINES_CTE} FROM pair_lines"


def retail_pairs_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Normalise the retail files into a CSV of ``basket_id`` and ``product_id``, and read it back."""
    input_dir = restore_archived_files(spark, data_dir, "till_lines")
    return export_retail_pairs(spark, input_dir, resolve_output_folder(spark, output))


RETAIL_PAIRS_EXPORT_SQL = f"WITH {RETAIL_LINES_CTE} FROM sales"


def retail_line_rejects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine and return every line that would fail a strict retail job, with its ``reason``."""
    validated_lines = validate_retail_lines(read_table(spark, data_dir, "till_lines"))
    return quarantine_rejected_lines(
        validated_lines, f"{resolve_output_folder(spark, output)}/rejects"
    )


RETAIL_LINE_REJECTS_SQL = f"""
WITH {RETAIL_LINES_CTE}
SELECT file_name, line_no, reason, raw_line FROM retail_lines WHERE reason IS NOT NULL
"""
