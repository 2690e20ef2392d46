"""Read and validate files of ``user,business`` lines with a header row."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, get, sha2, split

from basketweave.sources.lines import add_line_numbers, scan_lines
from basketweave.staging import join_staged_table, stage


def validate_pair_lines(lines: DataFrame) -> DataFrame:
    """Add a ``status`` to each numbered line, plus either its two IDs or a rejection ``reason``.

    The status is 'header' for every copy of the file's first line, 'rejected' for a line without a
    comma and otherwise 'pair'. ``user_id`` and ``business_id`` are the first two fields, verbatim:
    nothing is trimmed or unquoted, and the empty string is a valid ID.
    """
    return _classify_lines(_split(lines), "file_name")


def read_pair_files(spark: SparkSession, path: str) -> DataFrame:
    """Read and validate a file or folder. Only rejected lines keep their raw text and file name."""
    parsed_df = _split(scan_lines(spark.read, path))
    return _classify_lines(
        add_line_numbers(parsed_df, quoted="business_id IS NULL"), "file_id"
    )


def get_valid_pairs(validated_df: DataFrame) -> DataFrame:
    """Return ``user_id`` and ``business_id`` for every valid line, including duplicates."""
    return validated_df.where("status = 'pair'").select("user_id", "business_id")


def _split(lines: DataFrame) -> DataFrame:
    """Add the first two fields and a hash of the rest, which together identify duplicate lines."""
    fields = split("raw_line", ",", 3)
    user_id, business_id, rest = (get(fields, index) for index in range(3))
    return lines.withColumns(
        {"user_id": user_id, "business_id": business_id, "rest": sha2(rest, 256)}
    )


def _classify_lines(lines: DataFrame, file_col: str) -> DataFrame:
    fields_expr = "array(user_id, business_id, rest)"
    headers = stage(
        lines.where("line_no = 1").selectExpr(file_col, f"{fields_expr} AS header")
    )
    status_expr = f"""
        CASE WHEN user_id = header[0] AND {fields_expr} = header THEN 'header'
             WHEN business_id IS NOT NULL THEN 'pair'
             ELSE 'rejected' END
    """
    return (
        join_staged_table(lines, headers, [file_col], "left")
        .withColumn("status", expr(status_expr))
        .selectExpr(
            "file_name",
            "line_no",
            "raw_line",
            "status",
            "if(status = 'rejected', 'no_comma', NULL) AS reason",
            "if(status = 'pair', user_id, NULL) AS user_id",
            "if(status = 'pair', business_id, NULL) AS business_id",
        )
    )
