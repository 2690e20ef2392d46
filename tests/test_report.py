import pytest

from basketweave import MalformedInput, Report, read_report
from basketweave.sources.tables import create_literal_df
from tests.helpers import read_part_files, collect_sorted_rows, subsets


def make_report(spark, candidates, frequent):
    section_dfs = [
        create_literal_df(
            spark, [(sorted(items),) for items in itemsets], "items ARRAY<STRING>"
        )
        for itemsets in (candidates, frequent)
    ]
    return Report(*section_dfs)


def build_expected_itemsets(candidates, frequent):
    sections = {"Candidates:": candidates, "Frequent Itemsets:": frequent}
    return sorted(
        (section, tuple(sorted(items)))
        for section, itemsets in sections.items()
        for items in itemsets
    )


@pytest.mark.parametrize(
    "candidates, frequent, text",
    [
        (
            [["98"], ["100", "98"], ["100"], ["a b", "c"], ["a", "z"]],
            [["98"], ["100", "98"]],
            "Candidates:\n('100'),('98')\n\n('100', '98'),('a', 'z'),('a b', 'c')\n\n"
            "Frequent Itemsets:\n('98')\n\n('100', '98')",
        ),
        (
            [["it's\\"], ["{})"]],
            [],
            "Candidates:\n('it's\\'),('{})')\n\nFrequent Itemsets:\n",
        ),
        ([], [], "Candidates:\n\n\nFrequent Itemsets:\n"),
    ],
    ids=["both sections", "nothing frequent", "empty"],
)
def test_report_format_and_round_trip(spark, tmp_path, candidates, frequent, text):
    report = make_report(spark, candidates, frequent)
    report.write(f"{tmp_path}/report")
    assert read_part_files(tmp_path / "report") == text
    assert collect_sorted_rows(
        read_report(spark, f"{tmp_path}/report")
    ) == build_expected_itemsets(candidates, frequent)
    assert collect_sorted_rows(report.lines()) == list(
        enumerate(text.split("\n"), start=1)
    )


def test_long_line_spans_part_files_and_quotes_ids_like_repr(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    pairs = subsets(
        ["", "it's", 'a "b"', "'\"", "back\\slash", "\\'", "é", "\U0001f35c"], [2]
    )
    make_report(session, pairs, pairs).write(f"{tmp_path}/report")

    line = ",".join(map(repr, pairs))
    assert len(list(tmp_path.glob("report/part-*"))) > 2
    assert (
        read_part_files(tmp_path / "report")
        == f"Candidates:\n{line}\n\nFrequent Itemsets:\n{line}"
    )

    session.conf.set("spark.sql.files.maxPartitionBytes", "40")
    assert collect_sorted_rows(
        read_report(session, f"{tmp_path}/report")
    ) == build_expected_itemsets(pairs, pairs)


def test_read_report_rejects_text_without_section_headers(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("('a')")
    with pytest.raises(MalformedInput, match="Frequent Itemsets"):
        read_report(spark, str(tmp_path))
