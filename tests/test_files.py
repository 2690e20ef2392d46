"""Tests for reading and writing text files. All lines, including malformed ones, are synthetic."""

import pytest

from basketweave.sources.lines import read_lines, get_rejected_lines, write_line_files
from basketweave.sources.pair_files import validate_pair_lines, read_pair_files
from basketweave.sources.retail_files import validate_retail_lines, read_retail_files
from basketweave.sources.tables import create_literal_df
from tests.helpers import collect_sorted_rows


def make_lines_df(spark, lines, file_name="input.csv"):
    rows = [(file_name, *numbered_line) for numbered_line in enumerate(lines, start=1)]
    return create_literal_df(
        spark, rows[::-1], "file_name STRING, line_no BIGINT, raw_line STRING"
    )


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "700")
    session.conf.set("spark.sql.files.openCostInBytes", "0")
    files = {
        "long": [f"line {n}" * (n % 3) for n in range(500)],
        "short": ["é", "", "last"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\r\n".join(lines), "utf-8")

    rows = collect_sorted_rows(
        read_lines(session, str(tmp_path)), "file_name", "line_no", "raw_line"
    )
    assert [(path.rsplit("/", 1)[1], *rest) for path, *rest in rows] == [
        (name, *numbered_line)
        for name, lines in files.items()
        for numbered_line in enumerate(lines, start=1)
    ]


def test_long_file_is_written_as_part_files_with_headers(spark, tmp_path):
    write_line_files(
        make_lines_df(spark, ["head", "e", "", "c", "b", "a"]), f"{tmp_path}/out", 3
    )
    part_contents = [path.read_text() for path in sorted(tmp_path.rglob("part-*"))]
    assert part_contents == ["head\ne\n\nc\n", "head\nb\na\n"]


@pytest.mark.parametrize("name", ["a.csv", "", "_r=2/a+b %41 \u00e9.csv"])
def test_rejected_line_in_later_part_keeps_source_file_and_line_number(
    spark, tmp_path, name
):
    lines_df = make_lines_df(
        spark, ["head", *["1/2/24,7,,,,5"] * 4, "broken", "1/2/24,7,,,,6"], name
    )
    write_line_files(lines_df, f"{tmp_path}/out", 3)
    assert collect_sorted_rows(
        read_lines(spark, f"{tmp_path}/out")
    ) == collect_sorted_rows(lines_df)
    for read_files in (read_pair_files, read_retail_files):
        validated_df = read_files(spark, f"{tmp_path}/out")
        assert collect_sorted_rows(get_rejected_lines(validated_df).drop("reason")) == [
            (name, 6, "broken")
        ]
        # The raw text of valid lines is not kept in intermediate results.
        assert validated_df.where("raw_line LIKE '1/2/24%'").count() == 0


def test_pair_fields_are_preserved_verbatim(spark):
    expected = {
        "user,business": ("header", None, None),
        "1,007": ("pair", "1", "007"),
        "2,": ("pair", "2", ""),
        '"3", z,extra': ("pair", '"3"', " z"),
        "": ("rejected", None, None),
        "4;5": ("rejected", None, None),
    }
    validated_df = validate_pair_lines(
        make_lines_df(spark, [*expected, "user,business"])
    )
    actual = collect_sorted_rows(
        validated_df, "line_no", "status", "user_id", "business_id"
    )
    assert [row[1:] for row in actual] == [*expected.values(), ("header", None, None)]


def test_retail_lines_are_normalised_or_rejected(spark):
    expected = {
        '"11/1/2000","0042","a","b","c","4710000000001"': (
            None,
            "11/01/00-42",
            "4710000000001",
        ),
        "1/5/01,0,a,b,c,000": (None, "01/05/01-", "0"),
        "13/45/2000, +07 ,a,b,c,-0045,more": (None, "13/45/00-7", "-45"),
        f"123//5,-0,a,b,c,{'9' * 30}": (None, "123/00/5-", "9" * 30),
        "2000-11-01,1,a,b,c,1": ("bad_date", None, None),
        "": ("bad_date", None, None),
        "1/1/2000": ("short_row", None, None),
        "1/1/2000,abc": ("bad_customer", None, None),
        "1/1/2000,1,a,b,c": ("short_row", None, None),
        "1/1/2000,1,a,b,c,1.5": ("bad_product", None, None),
    }
    validated_df = validate_retail_lines(make_lines_df(spark, ["header", *expected]))
    actual = collect_sorted_rows(
        validated_df, "raw_line", "reason", "basket_id", "product_id"
    )
    assert {row[0]: row[1:] for row in actual} == expected
