"""End-to-end tests for the jobs that read files and write reports. All input data is synthetic."""

import pytest
from pyspark.sql.functions import col

from basketweave import (
    MalformedInput,
    Report,
    cli,
    run_pair_job,
    run_retail_job,
    two_pass,
)
from tests.helpers import (
    SAMPLE_USER_BASKETS,
    brute_force_supports,
    read_part_files,
    make_baskets,
    collect_sorted_rows,
    collect_supports,
)

PAIR_LINES = [
    "user_id,business_id",
    *(
        f"{user},{business}"
        for user, businesses in SAMPLE_USER_BASKETS.items()
        for business in businesses
    ),
    "user_id,business_id",
]

RETAIL_LINES = [
    '"transaction_date","customer_id","c2","c3","c4","product_id"',
    '"11/1/2000","00000042","a","b","c","4710000000001"',
    '"11/01/2000","42","a","b","c","0000000000098"',
    '"11/1/2000","00000042","a","b","c","98"',
    '"11/2/2000","00000042","a","b","c","4710000000001"',
    '"11/2/2000","00000042","a","b","c","98"',
    '"11/2/2000","00000042","a","b","c","100"',
    "1/5/01,0,a,b,c,100",
]

FREQUENT_SECTION_AT_SUPPORT_3 = (
    "Frequent Itemsets:\n('100'),('101'),('97'),('98')\n\n('100', '101')"
)
EMPTY_REPORT = "Candidates:\n\n\nFrequent Itemsets:\n"


@pytest.fixture
def paths(tmp_path):
    """Provide a function that writes lines to a CSV file and returns the job's input and output paths."""

    def write_input(lines):
        (tmp_path / "input.csv").write_text(
            "".join(f"{line}\n" for line in lines), "utf-8"
        )
        return str(tmp_path / "input.csv"), str(tmp_path / "out")

    return write_input


def test_pair_job_mines_business_itemsets_and_quarantines_malformed_lines(spark, paths):
    input_path, output_path = paths([*PAIR_LINES, "no comma"])
    itemsets = run_pair_job(spark, "user", 3, input_path, output_path, chunks=2)
    assert collect_supports(itemsets) == brute_force_supports(SAMPLE_USER_BASKETS, 3)
    assert read_part_files(f"{output_path}/report").endswith(
        FREQUENT_SECTION_AT_SUPPORT_3
    )
    rejects_df = spark.read.parquet(f"{output_path}/rejects")
    assert collect_sorted_rows(rejects_df) == [
        (f"file:{input_path}", len(PAIR_LINES) + 1, "no_comma", "no comma")
    ]


def test_pair_job_mines_user_itemsets_and_overwrites_report_on_empty_input(
    spark, paths
):
    input_path, output_path = paths(PAIR_LINES)
    itemsets = run_pair_job(spark, "business", 3, input_path, output_path)
    assert collect_supports(itemsets) == {
        ("1",): 4,
        ("2",): 4,
        ("3",): 6,
        ("5",): 3,
        ("1", "5"): 3,
    }
    assert run_pair_job(spark, "business", 3, *paths([])).count() == 0
    assert read_part_files(f"{output_path}/report") == EMPTY_REPORT


def test_report_with_explicit_chunk_assignment(spark, tmp_path):
    baskets = make_baskets(spark, SAMPLE_USER_BASKETS).labelled(
        "chunk_id", col("basket").isin("3", "4")
    )
    candidates = two_pass(baskets, 3)
    Report(candidates, candidates.where("frequent")).write(f"{tmp_path}/report")
    assert read_part_files(tmp_path / "report") == (
        "Candidates:\n('100'),('101'),('97'),('98')\n\n"
        "('100', '101'),('100', '98'),('101', '98'),('97', '98')\n\n"
        f"('100', '101', '98')\n\n{FREQUENT_SECTION_AT_SUPPORT_3}"
    )


def test_retail_job_exports_pairs_and_mines_large_baskets(spark, paths):
    input_path, output_path = paths(RETAIL_LINES)
    itemsets = run_retail_job(spark, 1.5, 2, input_path, output_path, strict=True)
    assert collect_supports(itemsets) == {
        ("4710000000001",): 2,
        ("98",): 2,
        ("4710000000001", "98"): 2,
    }
    assert read_part_files(f"{output_path}/pairs").splitlines() == [
        "DATE-CUSTOMER_ID,PRODUCT_ID",
        "11/01/00-42,4710000000001",
        "11/01/00-42,98",
        "11/01/00-42,98",
        "11/02/00-42,4710000000001",
        "11/02/00-42,98",
        "11/02/00-42,100",
        "01/05/01-,100",
    ]


def test_retail_job_without_large_baskets(spark, paths):
    input_path, output_path = paths(RETAIL_LINES)
    assert run_retail_job(spark, 3, 2, input_path, output_path).count() == 0
    assert read_part_files(f"{output_path}/report") == EMPTY_REPORT


def test_strict_mode_reports_first_malformed_line_and_writes_nothing(
    spark, paths, tmp_path
):
    with pytest.raises(
        MalformedInput, match=r"input\.csv, line 9: bad_customer in '1/5/01,abc'"
    ):
        run_retail_job(
            spark, 0, 2, *paths([*RETAIL_LINES, "1/5/01,abc", ""]), strict=True
        )
    assert not (tmp_path / "out").exists()


def test_unknown_orientation_raises(spark, paths):
    with pytest.raises(ValueError, match="Orientation"):
        run_pair_job(spark, "town", 3, *paths(PAIR_LINES))


def test_command_line(spark, paths, capsys):
    input_path, output_path = paths([*PAIR_LINES, ""])
    with pytest.raises(SystemExit, match="no_comma"):
        cli.main(["pairs", "user", "3", input_path, output_path, "--strict"])
    cli.main(["pairs", "1", "1/2", input_path, output_path])
    assert capsys.readouterr().out == f"5 frequent itemsets written to {output_path}\n"
    assert read_part_files(f"{output_path}/report").endswith(
        FREQUENT_SECTION_AT_SUPPORT_3
    )
