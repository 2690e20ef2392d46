import re

import pytest
from pyspark.errors import PySparkException

from basketweave.sources.durable import AppendOnlyTable, KeyedTable, WriteOnceTableStore
from basketweave.sources.partitioning import Partitioning
from basketweave.sources.tables import create_literal_df
from basketweave.staging import stage
from tests.helpers import collect_sorted_rows

SCHEMA = "name STRING, amount INT"
FIRST_LETTER_PARTITIONING = Partitioning("name", "ascii(name) - 97")


@pytest.fixture
def amounts(spark):
    return lambda **values: create_literal_df(spark, list(values.items()), SCHEMA)


def test_failed_write_does_not_create_table(spark, tmp_path):
    store = WriteOnceTableStore(spark, str(tmp_path))
    with pytest.raises(PySparkException):
        store.save(
            "numbers",
            spark.range(9).selectExpr("if(id = 8, raise_error('stop'), id) AS n"),
        )
    assert "numbers" not in store and store.names() == []

    store.save("numbers", spark.range(2), attempt=2)
    reopened_store = WriteOnceTableStore(spark, str(tmp_path))
    assert collect_sorted_rows(reopened_store.load("numbers")) == [(0,), (1,)]
    assert reopened_store.notes("numbers") == {"attempt": 2}


def test_append_is_idempotent_per_version(spark, tmp_path, amounts):
    table = AppendOnlyTable(spark, str(tmp_path), SCHEMA)
    assert collect_sorted_rows(table.read()) == []
    for version in (0, 1, 1):
        table.append(version, amounts(a=version))
    assert collect_sorted_rows(table.read()) == [("a", 0), ("a", 1)]


@pytest.mark.parametrize("compact_after", [2, 16])
def test_keyed_table_supports_time_travel(spark, tmp_path, amounts, compact_after):
    table = KeyedTable(
        spark, str(tmp_path), SCHEMA, ["name"], compact_after=compact_after
    )
    table.merge(0, amounts(a=1, b=1))
    table.insert(1, amounts(c=None))
    table.merge(2, amounts(a=2), deletions=amounts(b=0, unknown=0))
    table.merge(2, amounts(a=99))
    table.insert(4, amounts(b=4))
    table.restate(5, amounts(b=5, c=None, d=5), stale=table.read(4))
    assert [
        dict(collect_sorted_rows(table.read(version))) for version in range(-1, 6)
    ] == [
        {},
        {"a": 1, "b": 1},
        {"a": 1, "b": 1, "c": None},
        {"a": 2, "c": None},
        {"a": 2, "c": None},
        {"a": 2, "b": 4, "c": None},
        {"b": 5, "c": None, "d": 5},
    ]
    with pytest.raises(ValueError, match="older"):
        table.merge(3, amounts(a=3))


def parse_version_partitions(paths):
    """Return the sorted, distinct (version, partition) pairs in the given paths."""
    matches = (
        re.search(r"data/(\d+)-\w+/partition=(\d+)/", str(path)) for path in paths
    )
    return sorted({tuple(map(int, match.groups())) for match in matches})


def test_batch_reads_and_compacts_only_affected_partitions(spark, tmp_path, amounts):
    KeyedTable(spark, str(tmp_path), SCHEMA, ["name"], FIRST_LETTER_PARTITIONING).merge(
        0, amounts(a=1, b=1, c=1)
    )
    # The table keeps its stored partitioning when reopened without one.
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["name"], compact_after=2)
    table.add_counts(1, stage(amounts(a=1, b=1)))
    lookup_keys = stage(amounts(b=0).select("name"))
    assert parse_version_partitions(table.read(among=lookup_keys).inputFiles()) == [
        (0, 1),
        (1, 1),
    ]

    table.add_counts(2, stage(amounts(b=1)))
    assert parse_version_partitions(table.read().inputFiles()) == [
        (0, 0),
        (0, 2),
        (1, 0),
        (2, 1),
    ]
    assert collect_sorted_rows(table.read()) == [("a", 2), ("b", 3), ("c", 1)]


def test_expired_versions_are_deleted_from_disk(spark, tmp_path, amounts):
    def open_table():
        return KeyedTable(
            spark,
            str(tmp_path),
            SCHEMA,
            ["name"],
            FIRST_LETTER_PARTITIONING,
            1,
            keep_versions=2,
        )

    open_table().merge(0, amounts(a=0, b=0))
    table = open_table()
    for version in range(1, 5):
        table.merge(version, amounts(a=version))
    assert collect_sorted_rows(table.read(3)) == [("a", 3), ("b", 0)]
    with pytest.raises(ValueError, match="expired"):
        table.read(2)
    # Expired data written by an earlier run is listed but not deleted.
    assert parse_version_partitions(tmp_path.rglob("part-*")) == [
        (0, 0),
        (0, 1),
        (3, 0),
        (4, 0),
    ]
    assert parse_version_partitions(
        f"{directory}/" for directory in table.expired()
    ) == [(0, 0)]
