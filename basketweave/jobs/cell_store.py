"""Persistent basket storage that accepts late-arriving rows with no cutoff."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from basketweave.sources.durable import KeyedTable
from basketweave.sources.partitioning import by_days, by_hash
from basketweave.staging import StagedTable, stage


class BasketItemStore:
    """Stores one row per basket and ``item``, with its earliest arrival time in ``arrived_at``.

    Args:
        key_schema: The basket key columns and their types, as DDL. The store is partitioned on the
            first column, by week for a date and by hash otherwise. If a batch covers a narrow range
            of that column, such as one day, files outside the range are also skipped.
        item: The name of the item column in incoming rows.
    """

    def __init__(
        self, spark: SparkSession, base_path: str, key_schema: Sequence[str], item: str
    ):
        self.key = [field.split()[0] for field in key_schema]
        self._item = item
        schema = ", ".join([*key_schema, "item STRING", "arrived_at TIMESTAMP_NTZ"])
        partitioning = (by_days if key_schema[0].endswith(" DATE") else by_hash)(
            self.key[0]
        )
        self._table = KeyedTable(
            spark, base_path, schema, [*self.key, "item"], partitioning
        )

    def read(
        self, version: int | None = None, among: StagedTable | None = None
    ) -> DataFrame:
        """Read the stored basket-item rows; see :meth:`KeyedTable.read`."""
        return self._table.read(version, among)

    def absorb(self, df: DataFrame, version: int) -> StagedTable:
        """Upsert rows with a ``received_at`` column and return all rows of the affected baskets.

        Each returned row has the flags ``is_new`` and ``is_changed`` (new, or arrived earlier than
        the stored time). Replaying a version returns the same rows and writes nothing.
        """
        merge_key = [*self.key, "item"]
        incoming = (
            df.withColumnRenamed(self._item, "item")
            .dropna(subset=merge_key)
            .select(
                *merge_key,
                "received_at",
                expr("cast(NULL AS TIMESTAMP_NTZ) AS known_at"),
            )
        )
        if self._table.versions(up_to=version - 1):
            stored = self._stored_cells_of(incoming, version - 1)
            incoming = incoming.union(
                stored.select(*merge_key, "arrived_at", "arrived_at")
            )
        basket_items = stage(
            incoming.groupBy(*merge_key).agg(
                expr("min(received_at) AS arrived_at"),
                expr("min(known_at) IS NULL AS is_new"),
                expr("NOT min(known_at) <=> min(received_at) AS is_changed"),
            ),
            corrections="count_if(is_changed AND NOT is_new)",
        )
        changed = basket_items.df.where("is_changed")
        if basket_items.metrics["corrections"]:
            self._table.merge(version, changed)
        else:
            self._table.insert(version, changed, rebalance=False)
        return basket_items

    def _stored_cells_of(self, incoming: DataFrame, version: int) -> DataFrame:
        partition_col = self.key[0]
        affected = stage(
            incoming.select(*self.key).distinct(),
            low=f"min({partition_col})",
            high=f"max({partition_col})",
        )
        in_range = col(partition_col).between(
            affected.metrics["low"], affected.metrics["high"]
        )
        return self.read(version, among=affected).where(in_range)


def create_purchase_store(spark: SparkSession, base_path: str) -> BasketItemStore:
    """Create a store of product baskets keyed by sale date and customer."""
    return BasketItemStore(
        spark, base_path, ["sold_on DATE", "customer_id BIGINT"], "product_id"
    )
