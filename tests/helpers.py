"""Shared test data, brute-force reference implementations and assertion helpers."""

import math
import random
import re
from collections import Counter
from itertools import combinations
from pathlib import Path
from unittest import mock

import duckdb

from basketweave import Baskets
from basketweave.sources.filesystem import FileSystem
from basketweave.sources.tables import create_literal_df

# Ids that differ only in padding, case or Unicode form, or that sort differently as numbers, in
# UTF-16 or once joined by commas.
EDGE_CASE_IDS = ["", " a", "a", "a b", "A", "007", "7", "100", "98"]
EDGE_CASE_IDS += ["\u00e9", "e\u0301", "\uff4e", "\U0001f35c"]

# Businesses visited by five users, small enough to mine by hand.
SAMPLE_USER_BASKETS = {
    "1": ["100", "98", "101", "102", "100"],
    "2": ["100", "101", "97", "99"],
    "3": ["102", "103", "105", "97", "98", "99"],
    "4": ["97", "98"],
    "5": ["100", "101", "98"],
}


def generate_basket_contents(seed, count=60, items=EDGE_CASE_IDS, largest=8):
    """Generate random baskets keyed by sequential id, with skewed item frequencies."""
    rng = random.Random(seed)
    weights = [1 / rank for rank in range(2, len(items) + 2)]
    return {
        str(basket_id): sorted(
            set(rng.choices(items, weights, k=rng.randint(1, largest)))
        )
        for basket_id in range(count)
    }


def make_baskets(spark, contents):
    """Build baskets keyed by ``basket`` from rows that include duplicates and nulls."""
    rows = [
        (basket_id, item) for basket_id, items in contents.items() for item in items
    ]
    rows += [*rows[:3], (None, "a"), ("without items", None)]
    df = create_literal_df(spark, rows, "basket STRING, thing STRING")
    return Baskets.from_rows(df, ["basket"], "thing")


def subsets(items, sizes=None):
    items = sorted(set(items))
    return [
        s
        for size in sizes or range(1, len(items) + 1)
        for s in combinations(items, size)
    ]


def brute_force_supports(contents, min_support=1, sizes=None):
    """Compute support counts by enumerating every subset of every basket."""
    counts = Counter(s for items in contents.values() for s in subsets(items, sizes))
    return {
        itemset: support
        for itemset, support in counts.items()
        if support >= min_support
    }


def collect_sorted_rows(df, *columns):
    """Collect rows as a sorted list of tuples, converting arrays to tuples."""
    rows = (df.select(*columns) if columns else df).collect()
    return _sort_rows(
        tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in rows
    )


def collect_supports(itemsets_df):
    """Collect a mapping of ``items`` to ``support``, asserting that itemsets are unique."""
    rows = collect_sorted_rows(itemsets_df, "items", "support")
    assert len(rows) == len(dict(rows))
    return dict(rows)


def read_part_files(directory):
    """Concatenate the text of a directory's part files in filename order."""
    return "".join(
        part.read_text("utf-8") for part in sorted(Path(directory).glob("part-*"))
    )


def get_file_mtimes(directory):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def inject_manifest_failure(path_part):
    """Return a patch that fails manifest (not data) writes to paths containing ``path_part``."""
    original_publish = FileSystem.publish_text

    def publish_or_fail(fs, path, text):
        if path_part in path:
            raise OSError("simulated stop")
        original_publish(fs, path, text)

    return mock.patch.object(FileSystem, "publish_text", publish_or_fail)


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def assert_scalable_plan(df):
    """Assert that the plan has no cross join, nested loop join or Python UDF, and return ``df``."""
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow", plan
    ), plan
    return df


def connect_duckdb(data_dir):
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
    return connection


def assert_matches_sql(df, data_dir, query):
    """Assert that ``df`` matches the DuckDB query result, and return its row count."""
    return collect_and_verify_with_sql(df, data_dir, query).num_rows


def collect_and_verify_with_sql(df, data_dir, query):
    """Collect ``df`` as an Arrow table, asserting its schema and rows match the DuckDB query's."""
    actual = df.toArrow()
    expected = connect_duckdb(data_dir).sql(query).to_arrow_table()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, _arrow_to_sorted_rows(expected))
    return actual


def assert_same_rows(table, expected):
    """Assert that an Arrow table has the expected rows, ignoring order and rounding error."""
    expected = _sort_rows(expected)
    assert table.num_rows == len(expected)
    for row, expected_row in zip(_arrow_to_sorted_rows(table), expected, strict=True):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), (row, expected_row)


def _arrow_to_sorted_rows(table):
    return _sort_rows(
        zip(*(column.to_pylist() for column in table.columns), strict=True)
    )


def _sort_rows(rows):
    return sorted(
        rows, key=lambda row: [(v is None, v) for v in row if not isinstance(v, float)]
    )


def _values_match(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b
