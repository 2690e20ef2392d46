"""Exact market-basket analysis on Spark DataFrames."""

from basketweave.jobs.reports import Orientation, run_pair_job, run_retail_job
from basketweave.operators.baskets import Baskets
from basketweave.operators.condensed import mine_closed, mine_maximal
from basketweave.operators.containment import as_itemsets, containing, count_supports
from basketweave.operators.mining import mine
from basketweave.operators.pairs import frequent_pairs
from basketweave.operators.rules import derive_rules
from basketweave.operators.son import chunked, two_pass
from basketweave.operators.supports import Measure, Share
from basketweave.sources.lines import MalformedInput
from basketweave.sources.report import Report, read_report

__all__ = [
    "Baskets",
    "MalformedInput",
    "Measure",
    "Orientation",
    "Report",
    "Share",
    "as_itemsets",
    "chunked",
    "containing",
    "count_supports",
    "derive_rules",
    "frequent_pairs",
    "mine",
    "mine_closed",
    "mine_maximal",
    "read_report",
    "run_pair_job",
    "run_retail_job",
    "two_pass",
]
