"""Tests for physical plans, including intermediate plans executed before a result is returned."""

import re

import pytest

from basketweave.plans import audits, files, lists, mining, two_pass
from tests.helpers import get_physical_plan
from tests.odd_tables import write_tables


@pytest.fixture
def plans_of(spark, tmp_path, monkeypatch):
    """Provide a function that runs an analysis and returns the physical plans of its checkpoints and result."""
    dataframe_class = type(spark.range(1))
    plans = []
    original_checkpoint = dataframe_class.checkpoint

    def record_plan_and_checkpoint(df):
        plans.append(get_physical_plan(df))
        return original_checkpoint(df)

    def collect_plans(analysis):
        result_df = analysis(spark, write_tables(tmp_path))
        return "\n".join([*plans, get_physical_plan(result_df)])

    monkeypatch.setattr(dataframe_class, "checkpoint", record_plan_and_checkpoint)
    return collect_plans


def test_fact_table_is_scanned_once(plans_of, either_limits):
    plan_lines = plans_of(mining.order_brand_itemsets).splitlines()
    assert sum("FileScan" in line and "l_orderkey" in line for line in plan_lines) == 1


@pytest.mark.parametrize("analysis", [files.user_sets_job, two_pass.son_candidates])
def test_plans_use_only_equi_joins_and_no_python_udfs(plans_of, analysis):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|Python|Pandas", plans_of(analysis)
    )


@pytest.mark.parametrize(
    "analysis", [mining.order_brand_itemsets, lists.saved_list_matches]
)
def test_large_tables_are_not_broadcast(plans_of, tight_limits, analysis):
    assert "Broadcast" not in plans_of(analysis)


def test_audit_rebalances_by_text_without_sha2_or_itemset_broadcast(plans_of):
    plans = plans_of(audits.report_audit)
    assert re.search(r"hashpartitioning\(text#\d+, \d+\), REBALANCE", plans)
    assert not re.search(r"sha2|BroadcastHashJoin \[(items|itemset|_set)#", plans)


def test_mining_scans_use_column_pruning_and_predicate_pushdown(plans_of):
    scans = [
        line
        for line in plans_of(mining.maximal_itemsets).splitlines()
        if "FileScan" in line
    ]
    assert len(scans) == 2
    for scan in scans:
        assert (
            "ReadSchema: struct<sold_on:date,customer_id:bigint,product_id:string>"
            in scan
        )
        assert "PushedFilters: [IsNotNull(sold_on), IsNotNull(customer_id)" in scan
