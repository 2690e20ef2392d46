"""Check each analysis that has a reference SQL query against it, on edge-case and empty tables.

Analyses implemented in ``tests.brute_force`` are also checked against that implementation.
"""

import importlib
import pkgutil
from concurrent.futures import ThreadPoolExecutor

import pytest

from basketweave import plans
from tests.brute_force import Shop
from tests.helpers import (
    assert_same_rows,
    collect_and_verify_with_sql,
    assert_scalable_plan,
)
from tests.odd_tables import write_tables


def discover_analyses_with_sql():
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        namespace = vars(importlib.import_module(module_info.name))
        for name, statement in namespace.items():
            if name.endswith("_SQL"):
                analysis = namespace[name.removesuffix("_SQL").lower()]
                yield pytest.param(analysis, statement, id=analysis.__name__)


@pytest.fixture(scope="module")
def comparisons(request, spark, scalable_steps, tmp_path_factory):
    """Run the selected comparisons concurrently, since each uses only one core on tiny tables."""
    data_dirs = {
        tables: write_tables(tmp_path_factory.mktemp(tables), empty=tables == "empty")
        for tables in ("odd", "empty")
    }

    def compare(tables, analysis, statement):
        result_df = assert_scalable_plan(analysis(spark, data_dirs[tables]))
        return (
            collect_and_verify_with_sql(result_df, data_dirs[tables], statement),
            data_dirs[tables],
        )

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        item: pool.submit(compare, **item.callspec.params) for item in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("analysis, statement", list(discover_analyses_with_sql()))
@pytest.mark.parametrize("tables", ["odd", "empty"])
def test_analysis_matches_reference_sql(
    request, comparisons, tables, analysis, statement
):
    table, data_dir = comparisons[request.node].result()
    assert table.num_rows > 0 or tables == "empty"
    if tables == "odd" and hasattr(Shop, analysis.__name__):
        assert_same_rows(table, getattr(Shop(data_dir), analysis.__name__)())
