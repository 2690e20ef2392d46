from basketweave.operators.ordering import with_row_number
from tests.helpers import collect_sorted_rows


def test_row_numbers_are_consecutive_when_group_spans_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(900).selectExpr(
        "if(id % 3 = 0, id % 7, 3) AS team", "string(id) AS name"
    )
    names_by_team = {}
    for team, name in collect_sorted_rows(df):
        names_by_team.setdefault(team, []).append(name)

    result_df = with_row_number(df, ["name"], within=["team"])
    assert collect_sorted_rows(result_df, "team", "name", "place", "group_size") == [
        (team, name, row_number, len(names))
        for team, names in names_by_team.items()
        for row_number, name in enumerate(names, start=1)
    ]
