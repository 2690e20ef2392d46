"""Basket loaders and settings shared across analyses."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from basketweave.functions.itemsets import itemset_columns
from basketweave.operators.baskets import Baskets
from basketweave.operators.supports import Share
from basketweave.sources.lines import write_line_files
from basketweave.sources.tables import read_table
from basketweave.staging import make_scratch_path

CUSTOMER_DAY_KEY = ["sold_on", "customer_id"]

# Minimum support for product itemsets, unless an analysis overrides it.
DEFAULT_MIN_SUPPORT = Share(one_in=500, at_least=5)

# Split date for analyses that train on historical data and evaluate on later data.
CUTOFF_DAY = date(2024, 2, 1)


def load_customer_day_baskets(spark: SparkSession, data_dir: str) -> Baskets:
    """Load one basket of purchased products per customer and day."""
    return Baskets.from_rows(
        read_table(spark, data_dir, "purchases"), CUSTOMER_DAY_KEY, "product_id"
    )


def load_user_baskets(spark: SparkSession, data_dir: str) -> Baskets:
    """Load one basket of visited businesses per user."""
    return Baskets.from_rows(
        read_table(spark, data_dir, "visits"), ["user_id"], "business_id"
    )


def load_business_baskets(spark: SparkSession, data_dir: str) -> Baskets:
    """Load one basket of visiting users per business. Chain businesses produce very wide baskets."""
    return Baskets.from_rows(
        read_table(spark, data_dir, "visits"), ["business_id"], "user_id"
    )


def restore_archived_files(spark: SparkSession, data_dir: str, table_name: str) -> str:
    """Restore the text files archived in a lines table to a new folder, and return its path."""
    scratch_dir = make_scratch_path(spark, table_name)
    write_line_files(read_table(spark, data_dir, table_name), scratch_dir)
    return scratch_dir


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if set, otherwise a new path under the checkpoint directory."""
    return output or make_scratch_path(spark, "output")


def flatten_supports(itemsets: DataFrame) -> DataFrame:
    """Project itemsets to the ``itemset``, ``set_size`` and ``support`` output columns."""
    return itemsets.select(*itemset_columns(), "support")
