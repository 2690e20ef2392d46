"""Read and write text files as DataFrames of ``file_name``, ``line_no`` and ``raw_line``.

Input is read as text rather than CSV because jobs must account for every line. Spark's CSV reader
drops blank lines, turns empty fields into nulls and does not expose line numbers.
"""

import logging

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    isnull,
    lit,
    regexp_extract,
    replace,
    url_decode,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from basketweave.operators.ordering import number_sorted_slices
from basketweave.sources.tables import overwrite_table

logger = logging.getLogger(__name__)

REJECT_COLUMNS = ("file_name", "line_no", "reason", "raw_line")

# The path suffix of a split from ``write_line_files``, and Spark's partition value for an empty name.
_SPLIT_PATH_PATTERN = r"/restored_from=([^/]*)/lines_skipped=(\d+)/[^/]*$"
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class MalformedInput(ValueError):
    """Raised when an input line is rejected in strict mode."""


def scan_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Scan the UTF-8 lines of all files under ``path`` as input for :func:`add_line_numbers`."""
    return (
        reader.option("recursiveFileLookup", True)
        .text(path)
        .selectExpr(
            "_metadata.file_path AS file_name",
            "_metadata.file_block_start AS split_start",
            "value AS raw_line",
        )
    )


def add_line_numbers(scanned_df: DataFrame, quoted: str = "true") -> DataFrame:
    """Add a 1-based ``line_no`` and a ``file_id`` to each line.

    The input must not have been filtered or shuffled since the scan. Large files are still read in
    parallel, and their lines are not shuffled. The lines are materialized, with ``file_name`` and
    ``raw_line`` set to null unless the SQL predicate ``quoted`` is true.
    """
    masked_columns = {
        name: when(expr(quoted), col(name)) for name in ("file_name", "raw_line")
    }
    masked_df = scanned_df.withColumn("file_id", xxhash64("file_name")).withColumns(
        masked_columns
    )
    numbered_df = number_sorted_slices(masked_df, col("split_start"), ["file_id"])
    return numbered_df.withColumnRenamed("place", "line_no").drop(
        "split_start", "group_size"
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read numbered lines from a file, or from all files under a folder."""
    lines = restore_source_positions(add_line_numbers(scan_lines(spark.read, path)))
    return lines.select("file_name", "line_no", "raw_line")


def write_line_files(
    lines: DataFrame, path: str, lines_per_file: int = 2_000_000
) -> None:
    """Write lines back to text files, each in its own folder under ``path``, which must not exist.

    Large files are split so they can be written in parallel, and each split repeats the header.
    Folder names record each split's source file and offset for :func:`restore_source_positions`.
    """
    offset_expr = f"greatest(line_no - 2, 0) div {lines_per_file} * {lines_per_file}"
    headers = (
        lines.groupBy("file_name")
        .agg(
            expr("max(raw_line) FILTER (WHERE line_no = 1) AS raw_line"),
            expr(f"max({offset_expr}) AS last"),
        )
        .selectExpr(
            "file_name",
            f"explode(sequence(0, last, {lines_per_file}))",
            "1",
            "raw_line",
        )
    )
    data_lines = lines.where("line_no > 1").selectExpr(
        "file_name AS restored_from",
        f"{offset_expr} AS lines_skipped",
        "line_no",
        "raw_line",
    )
    partition_cols = ["restored_from", "lines_skipped"]
    (
        data_lines.union(headers)
        .repartition(*partition_cols)
        .sortWithinPartitions(*partition_cols, "line_no")
        .drop("line_no")
        .write.option("maxRecordsPerFile", 0)
        .partitionBy(*partition_cols)
        .text(path)
    )


def restore_source_positions(lines: DataFrame) -> DataFrame:
    """Restore the original ``file_name`` and ``line_no`` of lines from :func:`write_line_files`.

    Headers repeated in later splits are dropped. Lines from other files are unchanged.
    """
    encoded_name, line_offset = (
        regexp_extract("file_name", _SPLIT_PATH_PATTERN, group) for group in (1, 2)
    )
    # Decode twice: the name was escaped as a folder name, and again as part of a URI.
    source_name = when(encoded_name == _HIVE_DEFAULT_PARTITION, "").otherwise(
        _unescape_path(_unescape_path(encoded_name))
    )
    lines_with_offset = lines.withColumn("_skipped", line_offset.try_cast("long"))
    return (
        lines_with_offset.where("line_no > 1 OR coalesce(_skipped, 0) = 0")
        .withColumn(
            "file_name",
            when(isnull("_skipped"), col("file_name")).otherwise(source_name),
        )
        .withColumn("line_no", expr("line_no + coalesce(_skipped, 0)"))
        .drop("_skipped")
    )


def _unescape_path(text: Column) -> Column:
    return url_decode(replace(text, lit("+"), lit("%2B")))


def get_rejected_lines(validated_df: DataFrame) -> DataFrame:
    """Return lines that have a rejection ``reason``, with their source file and line number."""
    return restore_source_positions(validated_df.where("reason IS NOT NULL")).select(
        *REJECT_COLUMNS
    )


def quarantine_rejected_lines(
    validated_df: DataFrame, path: str, strict: bool = False
) -> DataFrame:
    """Write rejected lines to a table and return it. If ``strict``, raise on any rejected line."""
    rejected_df = get_rejected_lines(validated_df)
    if strict and (first_reject := rejected_df.orderBy("file_name", "line_no").first()):
        raise MalformedInput(
            f"{first_reject.file_name}, line {first_reject.line_no}: {first_reject.reason} in {first_reject.raw_line!r}"
        )
    quarantined_df = overwrite_table(rejected_df, path)
    if rejected_count := quarantined_df.count():
        logger.warning("%d unusable lines were set aside in %s", rejected_count, path)
    return quarantined_df
