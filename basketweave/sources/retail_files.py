"""Parse raw retail transaction files, and read and write normalised basket-product files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, isnull, lit, size, split, when

from basketweave.functions.retail import (
    normalize_integer_string,
    is_integer,
    format_short_date,
    get_unquoted_field,
)
from basketweave.sources.lines import add_line_numbers, scan_lines

# Zero-based indexes of the fields used in a transaction line.
_DATE_FIELD = 0
_CUSTOMER_FIELD = 1
_PRODUCT_FIELD = 5

# The column names in the header of a normalised file.
PAIR_HEADER = ("DATE-CUSTOMER_ID", "PRODUCT_ID")

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def validate_retail_lines(lines_df: DataFrame) -> DataFrame:
    """Add ``basket_id`` and ``product_id`` to valid lines and a ``reason`` to invalid ones.

    Each file's header line is skipped. The reason is the first error in field order: 'bad_date'
    (not three slash-separated parts), 'bad_customer' or 'bad_product' (not an integer), or
    'short_row' (missing field).
    """
    return _parse_retail_lines(lines_df).where("line_no > 1")


def validate_scanned_retail_lines(scanned_df: DataFrame) -> DataFrame:
    """Validate ``scan_lines`` output with the same rules as :func:`validate_retail_lines`.

    The input is parsed once and materialised.
    """
    return add_line_numbers(
        _parse_retail_lines(scanned_df), quoted="reason IS NOT NULL"
    ).where("line_no > 1")


def read_retail_files(spark: SparkSession, path: str) -> DataFrame:
    """Read and validate the lines of a file, or of all files under a directory."""
    return validate_scanned_retail_lines(scan_lines(spark.read, path))


def get_valid_sales(validated_df: DataFrame) -> DataFrame:
    """Return ``basket_id`` and ``product_id`` for each valid line, without deduplicating."""
    return validated_df.where("reason IS NULL").select("basket_id", "product_id")


def write_sales(sales_df: DataFrame, path: str) -> None:
    """Write normalised pairs as CSV part files, each with a header, overwriting existing output."""
    output_df = sales_df.select("basket_id", "product_id").toDF(*PAIR_HEADER)
    output_df.write.options(**_CSV_OPTIONS).csv(path, mode="overwrite")


def read_sales(spark: SparkSession, path: str) -> DataFrame:
    """Read the CSV files written by :func:`write_sales`."""
    schema = ", ".join(f"`{name}` STRING" for name in PAIR_HEADER)
    return (
        spark.read.options(**_CSV_OPTIONS)
        .csv(path, schema)
        .toDF("basket_id", "product_id")
    )


def _parse_retail_lines(lines_df: DataFrame) -> DataFrame:
    fields_df = lines_df.withColumn(
        "fields", split("raw_line", ",", _PRODUCT_FIELD + 2)
    ).withColumns(
        {
            "date_parts": split(get_unquoted_field("fields", _DATE_FIELD), "/"),
            "customer": get_unquoted_field("fields", _CUSTOMER_FIELD),
            "product": get_unquoted_field("fields", _PRODUCT_FIELD),
        }
    )
    reason = (
        when(size("date_parts") != 3, "bad_date")
        .when(isnull("customer"), "short_row")
        .when(~is_integer("customer"), "bad_customer")
        .when(isnull("product"), "short_row")
        .when(~is_integer("product"), "bad_product")
    )
    basket_id = concat(
        format_short_date("date_parts"),
        lit("-"),
        normalize_integer_string("customer", zero=""),
    )
    is_valid = isnull("reason")
    return fields_df.withColumn("reason", reason).select(
        *lines_df.columns,
        "reason",
        when(is_valid, basket_id).alias("basket_id"),
        when(is_valid, normalize_integer_string("product", zero="0")).alias(
            "product_id"
        ),
    )
