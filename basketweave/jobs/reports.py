"""Jobs that read text files and report candidate and frequent itemsets.

A job writes these directories under its output path, overwriting those of any earlier run:

``report``
    The text report.
``itemsets``
    A Parquet table of the frequent ``items`` with their ``support``.
``rejects``
    A Parquet table of malformed lines, with file, line number and reason.
``pairs``
    The retail job's normalised basket-product pairs, as CSV.
"""

from enum import Enum

from pyspark.sql import DataFrame, SparkSession

from basketweave.operators.baskets import Baskets
from basketweave.operators.mining import mine
from basketweave.operators.son import chunked, two_pass
from basketweave.operators.supports import Share, resolve_min_support
from basketweave.sources.lines import quarantine_rejected_lines
from basketweave.sources.pair_files import read_pair_files, get_valid_pairs
from basketweave.sources.report import Report
from basketweave.sources.retail_files import (
    read_retail_files,
    read_sales,
    get_valid_sales,
    write_sales,
)
from basketweave.sources.tables import overwrite_table


class Orientation(Enum):
    """Selects which column of a user-business pair is the basket key; the other is the item."""

    BY_USER = "user"
    BY_BUSINESS = "business"

    def baskets(self, pairs: DataFrame) -> Baskets:
        """Group ``user_id`` and ``business_id`` pairs into baskets by this orientation's key."""
        if self is Orientation.BY_USER:
            return Baskets.from_rows(pairs, ["user_id"], "business_id")
        return Baskets.from_rows(pairs, ["business_id"], "user_id")


def run_pair_job(
    spark: SparkSession,
    orientation: Orientation | str,
    min_support: int | Share,
    input_path: str,
    output_path: str,
    *,
    chunks: int = 1,
    strict: bool = False,
) -> DataFrame:
    """Mine ``user,business`` files and return the frequent ``items`` with their ``support``.

    Args:
        orientation: 'user' finds businesses that many users share, 'business' finds users who share
            many businesses.
        min_support: The inclusive support threshold, as a count or a fraction of the baskets.
        input_path: A file with a header line, or a directory of such files.
        output_path: The directory under which the results are written.
        chunks: The number of chunks in the first pass. Affects only the candidates.
        strict: Fail on the first malformed line instead of quarantining it.
    """
    orientation = Orientation(orientation)
    validated = read_pair_files(spark, input_path)
    quarantine_rejected_lines(validated, f"{output_path}/rejects", strict)
    baskets = orientation.baskets(get_valid_pairs(validated))
    return _mine_and_report(baskets, min_support, chunks, output_path)


def run_retail_job(
    spark: SparkSession,
    larger_than: float,
    min_support: int | Share,
    input_path: str,
    output_path: str,
    *,
    chunks: int = 1,
    strict: bool = False,
) -> DataFrame:
    """Mine raw retail files and return the frequent ``items`` with their ``support``.

    A basket holds one customer's purchases on one day and is kept only if it has strictly more than
    ``larger_than`` distinct products. See :func:`run_pair_job` for the other arguments.
    """
    sales = export_retail_pairs(spark, input_path, output_path, strict=strict)
    baskets = Baskets.from_rows(sales, ["basket_id"], "product_id").larger_than(
        larger_than
    )
    return _mine_and_report(baskets, min_support, chunks, output_path)


def export_retail_pairs(
    spark: SparkSession, input_path: str, output_path: str, *, strict: bool = False
) -> DataFrame:
    """Write only ``pairs`` and ``rejects``, then read back and return the pairs."""
    validated = read_retail_files(spark, input_path)
    quarantine_rejected_lines(validated, f"{output_path}/rejects", strict)
    write_sales(get_valid_sales(validated), f"{output_path}/pairs")
    return read_sales(spark, f"{output_path}/pairs")


def _mine_and_report(
    baskets: Baskets, min_support: int | Share, chunks: int, output_path: str
) -> DataFrame:
    threshold = resolve_min_support(min_support, baskets)
    table_path = f"{output_path}/itemsets"
    if chunks == 1:
        # A single chunk uses the global threshold, so its candidates need no second pass.
        candidates = frequent = overwrite_table(mine(baskets, threshold), table_path)
    else:
        candidates = two_pass(chunked(baskets, chunks, baskets.key[0]), threshold)
        confirmed = candidates.where("frequent").select("items", "support")
        frequent = overwrite_table(confirmed, table_path)
    Report(candidates, frequent).write(f"{output_path}/report")
    return frequent
