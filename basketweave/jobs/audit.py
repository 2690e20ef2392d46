"""Audit reports from earlier runs against the current baskets."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, split

from basketweave.functions.itemsets import itemset_to_string
from basketweave.operators.baskets import Baskets
from basketweave.operators.containment import count_supports
from basketweave.sources.lines import quarantine_rejected_lines, read_lines
from basketweave.sources.report import (
    HEADINGS,
    validate_report_lines,
    extract_report_itemsets,
)
from basketweave.staging import checkpoint_reliably, shuffle_join


def audit_reports(
    baskets: Baskets,
    min_support: int,
    input_path: str,
    output_path: str,
    *,
    strict: bool = False,
) -> DataFrame:
    """Recount the itemsets reported under ``input_path`` and return those whose status changed.

    Returns ``file_name``, ``items``, the current ``support`` and a ``finding``:
    'no_longer_frequent' for an itemset reported as frequent, or 'now_frequent' for one reported
    only as a candidate. Malformed lines are quarantined in ``rejects`` under ``output_path``; with
    ``strict``, the first one raises an error.
    """
    validated = validate_report_lines(
        read_lines(baskets.narrow.sparkSession, input_path)
    )
    quarantine_rejected_lines(validated, f"{output_path}/rejects", strict)
    # Report IDs have no commas, so the joined string is a safe key that sorts and compresses well.
    itemset = itemset_to_string("items").alias("itemset")
    items = split("itemset", ",").alias("items")
    was_frequent = (col("heading") == HEADINGS[1]).alias("was_frequent")
    parsed = checkpoint_reliably(
        extract_report_itemsets(validated).select("file_name", itemset, was_frequent)
    )
    reported = parsed.groupBy("file_name", "itemset").agg(
        expr("max(was_frequent) AS was_frequent")
    )
    supports = count_supports(baskets, parsed.select(items), many=True)
    return (
        shuffle_join(reported, supports.select(itemset, "support"), ["itemset"], "left")
        .fillna(0, ["support"])
        .where(f"was_frequent != (support >= {min_support})")
        .withColumn(
            "finding", expr("if(was_frequent, 'no_longer_frequent', 'now_frequent')")
        )
        .select("file_name", items, "support", "finding")
    )
