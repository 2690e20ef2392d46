"""Incrementally maintain frequent itemsets from new and late-arriving retail rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from basketweave.jobs.cell_store import create_purchase_store
from basketweave.operators.baskets import Baskets
from basketweave.operators.containment import containing, count_supports
from basketweave.operators.mining import mine
from basketweave.operators.supports import Share
from basketweave.sources.durable import KeyedTable, WriteOnceTableStore
from basketweave.staging import StagedTable, shuffle_join, stage


class IncrementalItemsets:
    """Maintains customer-day baskets and their frequent itemsets under ``base_path``.

    An update mines only the affected baskets: an itemset can become frequent only if it gains
    enough support in them to reach the threshold (Cheung et al., the FUP algorithm). Stored
    supports are updated from those baskets alone, and only new candidates are counted in the
    historical baskets.
    """

    def __init__(self, spark: SparkSession, base_path: str, min_support: Share):
        self._min_support = min_support
        self._cells = create_purchase_store(spark, f"{base_path}/baskets")
        self._updates = WriteOnceTableStore(spark, f"{base_path}/updates")
        self.itemsets = KeyedTable(
            spark,
            f"{base_path}/itemsets",
            "items ARRAY<STRING>, support BIGINT",
            ["items"],
        )

    def update(self, df: DataFrame, version: int) -> DataFrame:
        """Apply a batch of rows as ``version``, starting at 0. Replaying a batch is idempotent.

        Returns the ``items`` frequent before or after the batch, with exact ``support_before`` and
        ``support_after`` and a ``status`` of 'kept', 'entered' or 'left'.
        """
        table_name = str(version)
        if table_name not in self._updates:
            if version and version - 1 not in self.itemsets:
                raise ValueError(
                    f"load {version - 1} has to be added before load {version}"
                )
            self._save_update(df, version)
        update = self._updates.load(table_name)
        self.itemsets.merge(
            version,
            upserts=update.where(
                "status != 'left' AND support_after != support_before"
            ).selectExpr("items", "support_after AS support"),
            deletions=update.where("status = 'left'"),
        )
        return update

    def _save_update(self, df: DataFrame, version: int) -> None:
        count_before = (
            self._updates.notes(str(version - 1))["baskets"] if version else 0
        )
        basket_items = self._cells.absorb(df, version)
        is_new_col = "is_new" if count_before else None
        affected = Baskets.from_rows(
            basket_items.df, self._cells.key, "item", value=is_new_col
        )
        count_after = (
            count_before
            + affected.count
            - (self._extended(basket_items) if version else 0)
        )
        old_threshold = self._min_support.of(count_before)
        new_threshold = self._min_support.of(count_after)

        if count_before:
            supports = self._corrected_supports(
                affected, version, old_threshold, new_threshold
            )
        else:
            supports = mine(affected, new_threshold).selectExpr(
                "items", "0L AS support_before", "support AS support_after"
            )
        status = f"""
            CASE WHEN support_before >= {old_threshold} AND support_after >= {new_threshold} THEN 'kept'
                 WHEN support_before >= {old_threshold} THEN 'left'
                 WHEN support_after >= {new_threshold} THEN 'entered' END
        """
        update = supports.withColumn("status", expr(status)).where("status IS NOT NULL")
        self._updates.save(str(version), update, baskets=count_after)

    def _extended(self, basket_items: StagedTable) -> int:
        """Count the affected baskets that already existed in the store."""
        return (
            basket_items.df.where("NOT is_new")
            .select(*self._cells.key)
            .distinct()
            .count()
        )

    def _corrected_supports(
        self, affected: Baskets, version: int, old_threshold: int, new_threshold: int
    ) -> DataFrame:
        stored = self.itemsets.read(version - 1)
        candidates = self._rising_sets(affected, version, old_threshold, new_threshold)
        new_candidates = stage(shuffle_join(candidates, stored, ["items"], "left_anti"))
        supports = stored
        if new_candidates.rows:
            supports = stored.union(
                count_supports(self._baskets(version - 1), new_candidates.df)
            )

        deltas = containing(affected, stored.select("items").union(new_candidates.df))
        deltas = deltas.where("array_contains(values, true)").selectExpr(
            "items", "0L", "1L"
        )
        return (
            supports.selectExpr("items", "support AS before", "support AS after")
            .union(deltas)
            .groupBy("items")
            .agg(
                expr("sum(before) AS support_before"),
                expr("sum(after) AS support_after"),
            )
        )

    def _rising_sets(
        self, affected: Baskets, version: int, old_threshold: int, new_threshold: int
    ) -> DataFrame:
        """Return a superset of the itemsets that become frequent with this batch."""
        min_delta = new_threshold - old_threshold + 1
        # At a very low threshold, nearly every subset of the affected baskets qualifies, so it is
        # cheaper to mine all baskets at the full threshold.
        if min_delta < max(
            self._min_support.at_least, self._min_support.of(affected.count) / 2
        ):
            return mine(self._baskets(version), new_threshold).select("items")
        return mine(affected, min_delta).select("items")

    def _baskets(self, version: int) -> Baskets:
        return Baskets.from_rows(self._cells.read(version), self._cells.key, "item")
