"""Incrementally maintain business-pair support counts from a change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from basketweave.jobs.edits import PairStateTable
from basketweave.operators.pair_changes import compute_pair_deltas
from basketweave.sources.durable import KeyedTable
from basketweave.staging import checkpoint_reliably, stage

_PAIR_COLUMNS = ["first", "second"]


class PairSupportTable:
    """Maintains the number of users shared by each pair of businesses under ``base_path``.

    ``stored`` holds every pair that occurs in any user's basket, regardless of basket size.
    """

    def __init__(self, spark: SparkSession, base_path: str):
        self._ledger = PairStateTable(spark, f"{base_path}/ledger")
        self.stored = KeyedTable(
            spark,
            f"{base_path}/supports",
            "first STRING, second STRING, support BIGINT",
            _PAIR_COLUMNS,
        )

    def load(self, visits: DataFrame) -> None:
        """Write the initial table as version 0."""
        self._ledger.load(visits)
        added = self._ledger.pairs(0).selectExpr(
            "*", "false AS was_present", "true AS present"
        )
        self.stored.insert(0, _compute_support_deltas(added), rebalance=False)

    def merge(self, edits: DataFrame, version: int) -> None:
        """Apply edits as ``version``, starting at 1, and delete pairs whose support drops to zero.

        Previously applied edits have no effect.
        """
        if version in self.stored:
            return
        if version - 1 not in self.stored:
            raise ValueError(
                f"version {version - 1} has to be stored before version {version}"
            )
        deltas = _compute_support_deltas(self._ledger.merge(edits, version))
        self.stored.add_counts(version, stage(deltas))

    def compare(self, before: int, after: int, min_support: int) -> DataFrame:
        """Return the pairs that are frequent in either version and whose support changed.

        Each row has ``first < second``, ``support_before``, ``support_after`` and a ``status`` of
        'entered', 'left' or 'changed'.
        """
        versions = (before, after)
        frequent = [
            self.stored.read(v).where(f"support >= {min_support}") for v in versions
        ]
        changed = checkpoint_reliably(
            _compare_supports(*frequent).where("support_before != support_after")
        )
        # Only pairs that crossed the threshold need a lookup among the many infrequent pairs.
        has_crossed = expr("support_before = 0 OR support_after = 0")
        lookup_keys = stage(changed.where(has_crossed).select(*_PAIR_COLUMNS))
        looked_up = _compare_supports(
            *(self.stored.read(v, among=lookup_keys) for v in versions)
        )
        status = f"""
            CASE WHEN support_before < {min_support} THEN 'entered'
                 WHEN support_after < {min_support} THEN 'left'
                 ELSE 'changed' END
        """
        return (
            changed.where(~has_crossed)
            .union(looked_up)
            .withColumn("status", expr(status))
        )


def _compare_supports(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    return (
        old_df.selectExpr(*_PAIR_COLUMNS, "support AS before", "0L AS after")
        .union(new_df.selectExpr(*_PAIR_COLUMNS, "0L", "support"))
        .groupBy(*_PAIR_COLUMNS)
        .agg(expr("sum(before) AS support_before"), expr("sum(after) AS support_after"))
    )


def _compute_support_deltas(pair_states: DataFrame) -> DataFrame:
    column_mapping = {
        "business_id": "item",
        "was_present": "before",
        "present": "after",
    }
    return compute_pair_deltas(
        pair_states.withColumnsRenamed(column_mapping), ["user_id"]
    )
