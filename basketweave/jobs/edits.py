"""Maintain user-business pairs and baskets from a change feed of add, remove and erase edits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from basketweave.sources.durable import KeyedTable
from basketweave.staging import (
    StagedTable,
    checkpoint_reliably,
    join_staged_table,
    stage,
)

_PAIR_COLUMNS = ["user_id", "business_id"]
_VERSION_TYPE = "STRUCT<edited_at: TIMESTAMP_NTZ, edit_id: BIGINT>"


class PairStateTable:
    """Tracks whether each user-business pair exists and which edit last set its state.

    Edits are ordered by their ``stamp``, ``(edited_at, edit_id)``. The table keeps the latest stamp
    for each pair, including tombstones for removed pairs, and for each user erasure. Merges are
    therefore idempotent and independent of arrival order.
    """

    def __init__(self, spark: SparkSession, base_path: str):
        self._pairs = KeyedTable(
            spark,
            f"{base_path}/pairs",
            f"user_id STRING, business_id STRING, stamp {_VERSION_TYPE}, present BOOLEAN",
            _PAIR_COLUMNS,
        )
        self._erasures = KeyedTable(
            spark,
            f"{base_path}/erasures",
            f"user_id STRING, erased {_VERSION_TYPE}",
            ["user_id"],
        )

    def load(self, visits: DataFrame) -> None:
        """Write the initial pairs as version 0. They are treated as older than every edit."""
        pairs = visits.select(*_PAIR_COLUMNS).dropna().distinct()
        self._pairs.merge(
            0,
            pairs.selectExpr(
                "*", f"cast(NULL AS {_VERSION_TYPE}) AS stamp", "true AS present"
            ),
        )

    def pairs(self, version: int | None = None) -> DataFrame:
        """Return the pairs that exist as of ``version``, which defaults to the latest."""
        return self._pairs.read(version).where("present").select(*_PAIR_COLUMNS)

    def merge(self, edits: DataFrame, version: int) -> DataFrame:
        """Apply a batch; return the edited users' pairs with ``was_present`` and ``present``."""
        edits = stage(_filter_effective_edits(edits))
        users = edits.view(edits.df.select("user_id").distinct())
        erasures = self._latest_erasures(edits, users, version)

        stored = self._pairs.read(version - 1, among=users)
        records = stored.selectExpr(
            *_PAIR_COLUMNS, "stamp", "present", "false AS edited"
        ).union(
            edits.df.where("edit_kind != 'erase'").selectExpr(
                *_PAIR_COLUMNS, "stamp", "edit_kind = 'add'", "true"
            )
        )
        latest = records.groupBy(*_PAIR_COLUMNS).agg(
            expr("max(struct(stamp, present)) AS last"),
            expr("some(present AND NOT edited) AS was_present"),
            expr("some(edited) AS edited"),
        )
        is_erased = "coalesce(last.stamp < erased, erased IS NOT NULL)"
        state = checkpoint_reliably(
            join_staged_table(latest, erasures, ["user_id"], "left").selectExpr(
                *_PAIR_COLUMNS,
                "last.stamp",
                "edited",
                "was_present",
                f"{is_erased} AS wiped",
                f"last.present AND NOT {is_erased} AS present",
            )
        )
        self._erasures.merge(version, erasures.df)
        self._pairs.merge(
            version, state.where("edited AND NOT wiped"), state.where("wiped")
        )
        return state.select(*_PAIR_COLUMNS, "was_present", "present")

    def _latest_erasures(
        self, edits: StagedTable, users: StagedTable, version: int
    ) -> StagedTable:
        stored = self._erasures.read(version - 1, among=users)
        erasures = stored.union(
            edits.df.where("edit_kind = 'erase'").select("user_id", "stamp")
        )
        return stage(erasures.groupBy("user_id").agg(expr("max(erased) AS erased")))


class UserBasketTable:
    """Stores each user's businesses as a basket. A batch rewrites only the baskets it changes."""

    def __init__(self, spark: SparkSession, base_path: str):
        self._ledger = PairStateTable(spark, f"{base_path}/ledger")
        self._baskets = KeyedTable(
            spark,
            f"{base_path}/baskets",
            "user_id STRING, items ARRAY<STRING>",
            ["user_id"],
        )

    def load(self, visits: DataFrame) -> None:
        """Write the initial table as version 0."""
        self._ledger.load(visits)
        items = expr("sort_array(collect_list(business_id)) AS items")
        self._baskets.merge(0, self._ledger.pairs(0).groupBy("user_id").agg(items))

    def merge(self, edits: DataFrame, version: int) -> None:
        """Apply a batch of edits as ``version``, starting at 1. Replaying a batch is a no-op."""
        if version in self._baskets:
            return
        baskets = (
            self._ledger.merge(edits, version)
            .groupBy("user_id")
            .agg(
                expr(
                    "sort_array(collect_list(business_id) FILTER (WHERE present)) AS items"
                ),
                expr("some(present != was_present) AS changed"),
            )
            .where("changed")
        )
        self._baskets.merge(
            version, baskets.where("size(items) > 0"), baskets.where("size(items) = 0")
        )

    def read(self) -> DataFrame:
        """Return ``user_id`` and canonical ``items`` for each user with at least one business."""
        return self._baskets.read()


def _filter_effective_edits(edits: DataFrame) -> DataFrame:
    """Drop invalid edits and add the ``stamp`` ordering column."""
    is_valid = """
        user_id IS NOT NULL
        AND (edit_kind = 'erase' OR (edit_kind IN ('add', 'remove') AND business_id IS NOT NULL))
    """
    stamp_expr = "struct(edited_at, edit_id) AS stamp"
    return edits.where(is_valid).selectExpr(*_PAIR_COLUMNS, "edit_kind", stamp_expr)
