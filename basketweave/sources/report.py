"""Read, write and validate the text report of candidate and frequent itemsets.

::

    Candidates:
    ('100'),('101'),('98')

    ('100', '101'),('100', '98')

    Frequent Itemsets:
    ('100'),('101'),('98')

    ('100', '101')
"""

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    forall,
    isnull,
    posexplode,
    regexp_replace,
    split,
    struct,
    when,
)

from basketweave.functions.itemsets import canonicalize_itemset
from basketweave.functions.rendering import is_rendered, parse_itemset, format_itemset
from basketweave.operators.ordering import number_sorted_slices
from basketweave.sources.filesystem import FileSystem
from basketweave.sources.lines import MalformedInput, scan_lines
from basketweave.sources.tables import create_literal_df
from basketweave.staging import join_staged_table, stage

# The headings of the two sections, in order.
HEADINGS = ("Candidates:", "Frequent Itemsets:")


class Report:
    """A text report built from two DataFrames of distinct, canonical ``items``.

    Only the outline is collected to the driver, with one row per section and itemset size.
    """

    def __init__(self, candidates: DataFrame, frequent: DataFrame):
        self._spark = candidates.sparkSession
        candidates_df, frequent_df = (
            itemsets_df.selectExpr(
                f"{section} AS section", "size(items) AS set_size", "items"
            )
            for section, itemsets_df in enumerate((candidates, frequent))
        )
        self._entries = candidates_df.union(frequent_df)
        levels_df = self._entries.groupBy("section", "set_size").agg(
            expr("min(items) AS items")
        )
        self._levels = sorted(levels_df.collect())

    def lines(self) -> DataFrame:
        """Return 1-based ``line_no`` and ``report_line``. Itemsets of equal size share a line."""
        outline = list(enumerate(self._outline(), start=1))
        static_lines = [
            (line_no, line) for line_no, line in outline if isinstance(line, str)
        ]
        level_positions = [
            (line_no, *line[:2]) for line_no, line in outline if isinstance(line, Row)
        ]
        itemset_lines_df = (
            self._entries.withColumn("text", format_itemset("items"))
            .groupBy("section", "set_size")
            .agg(
                expr("listagg(text, ',') WITHIN GROUP (ORDER BY items) AS report_line")
            )
        )
        positions_df = create_literal_df(
            self._spark, level_positions, "line_no BIGINT, section INT, set_size INT"
        )
        return (
            itemset_lines_df.join(broadcast(positions_df), ["section", "set_size"])
            .select("line_no", "report_line")
            .union(
                create_literal_df(
                    self._spark, static_lines, "line_no BIGINT, report_line STRING"
                )
            )
        )

    def write(self, path: str) -> None:
        """Write the report as UTF-8 part files, overwriting the directory ``path``.

        Concatenating the files in name order gives the full report. A line can be far too large
        for one task, so itemsets are sorted and written as individual records, and a file may end
        mid-line. A small report produces a single file.
        """
        template = "\n".join(
            line if isinstance(line, str) else "{}" for line in self._outline()
        )
        *prefixes, suffix = template.split("{}")
        prefixes_df = create_literal_df(
            self._spark,
            [
                (*level, prefix)
                for level, prefix in zip(self._levels, prefixes, strict=True)
            ],
            "section INT, set_size INT, items ARRAY<STRING>, lead STRING",
        )
        # The text writer requires a record separator, so use each itemset's closing parenthesis.
        (
            self._entries.join(
                broadcast(prefixes_df), ["section", "set_size", "items"], "left"
            )
            .orderBy("section", "set_size", "items")
            .withColumn("text", format_itemset("items"))
            .selectExpr("concat(coalesce(lead, ','), left(text, length(text) - 1))")
            .write.mode("overwrite")
            .text(path, lineSep=")")
        )
        if suffix:
            FileSystem(self._spark).publish_text(f"{path}/part-last.txt", suffix)

    def _outline(self) -> list[str | Row]:
        """Return the report lines, with a level row as a placeholder for each line of itemsets."""
        lines: list[str | Row] = []
        for section, heading in enumerate(HEADINGS):
            lines.append(heading)
            for body_line in [
                level for level in self._levels if level.section == section
            ] or [""]:
                lines += [body_line, ""]
        return lines[:-1]


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read ``items`` and their section ``heading`` from a report file or directory of part files.

    Records are split on itemset boundaries rather than newlines, so a very long line is still read
    in parallel. IDs must not contain commas or line breaks; IDs read from files never do.
    """
    records_df = scan_lines(spark.read.option("lineSep", ",("), path)
    records_df = number_sorted_slices(
        records_df, struct("file_name", "split_start"), within=[]
    )
    fragments_df = records_df.select(
        "place", posexplode(split("raw_line", "\n")).alias("step", "text")
    )
    second_heading = fragments_df.where(col("text") == HEADINGS[1]).first()
    if second_heading is None:
        raise MalformedInput(f"{path} has no line {HEADINGS[1]!r}")

    in_second_section = expr(
        f"array(place, step) > array({second_heading.place}L, {second_heading.step})"
    )
    ids = regexp_replace("text", r"\A\(|\)\z", "")
    return fragments_df.where("endswith(text, ')')").select(
        when(in_second_section, HEADINGS[1]).otherwise(HEADINGS[0]).alias("heading"),
        parse_itemset(ids).alias("items"),
    )


def validate_report_lines(lines_df: DataFrame) -> DataFrame:
    """Validate numbered lines of untrusted reports, adding ``heading``, ``sets`` and ``reason``.

    Each line is assigned the nearest preceding heading in its file. An invalid line is rejected in
    full with reason 'no_heading' or 'bad_sets' (anything other than itemsets separated by commas
    without spaces). Headings and empty lines are dropped.
    """
    is_heading = col("raw_line").isin(*HEADINGS)
    outline = expr("collect_list(struct(line_no, raw_line)) AS outline")
    outlines = stage(lines_df.where(is_heading).groupBy("file_name").agg(outline))
    body_lines_df = lines_df.where(~is_heading & (col("raw_line") != ""))
    body_lines_df = join_staged_table(body_lines_df, outlines, ["file_name"], "left")
    preceding_heading = expr(
        "array_max(filter(outline, above -> above.line_no < line_no)).raw_line"
    )
    # Commas within an itemset are always followed by a space, so the split does not match them.
    parsed_df = body_lines_df.withColumns(
        {"heading": preceding_heading, "sets": split("raw_line", r",(?=\()")}
    )
    is_well_formed = forall("sets", is_rendered)
    reason = when(isnull("heading"), "no_heading").when(~is_well_formed, "bad_sets")
    return parsed_df.withColumn("reason", reason).drop("outline")


def extract_report_itemsets(validated_df: DataFrame) -> DataFrame:
    """Return ``file_name``, ``heading`` and canonical ``items`` for each itemset in valid lines."""
    valid_df = validated_df.where("reason IS NULL")
    itemsets_df = valid_df.select("file_name", "heading", explode("sets").alias("text"))
    items = canonicalize_itemset(
        parse_itemset(expr("substring(text, 2, length(text) - 2)"))
    )
    # One line may hold a large share of the itemsets, so rebalance before parsing to avoid skew.
    # Partitioning by text co-locates duplicates, so partial aggregation works at any task count.
    return itemsets_df.hint("rebalance", "text").withColumn("items", items).drop("text")
