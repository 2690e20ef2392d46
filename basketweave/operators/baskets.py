"""Basket data model. A basket is the set of distinct items that share a key."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from basketweave import limits
from basketweave.functions.itemsets import canonicalize_itemset
from basketweave.staging import (
    StagedTable,
    checkpoint_reliably,
    join_staged_table,
    stage,
)

logger = logging.getLogger(__name__)

# Column names used internally by operators, and therefore not allowed as key columns.
_RESERVED_NAMES = frozenset("""
    item item_id items value values basket_size position first second partner place prefix tail stem
    open members choices mask support min_support
    """.split())


class Baskets:
    """A collection of baskets, stored in two layouts so that a large basket cannot overload a task.

    Attributes:
        key: The columns that identify a basket.
        narrow: One row per regular-sized basket: the key and ``items``, a canonical array of at
            most ``limits.WIDE_BASKET_ITEMS`` ids.
        wide: One row per item of every larger basket: the key and ``item``. None if there are none.
        pair_rows: Approximate number of item pairs in the narrow baskets; None if not computed.

    Baskets may have one value per item, such as a price. ``narrow`` then has ``values``, an array
    aligned with ``items``, and ``wide`` has ``value``.
    """

    def __init__(
        self,
        key: Sequence[str],
        narrow: DataFrame,
        wide: DataFrame | None = None,
        pair_rows: float | None = None,
    ):
        self.key = list(key)
        self.narrow = narrow
        self.wide = wide
        self.pair_rows = pair_rows

    @classmethod
    def from_rows(
        cls,
        df: DataFrame,
        key: Sequence[str],
        item_col: str,
        *,
        value: str | None = None,
        materialise: bool = True,
        few_items: bool = False,
    ) -> Baskets:
        """Group rows into baskets.

        Rows with a null key or item are dropped, and items are cast to string and deduplicated.
        With ``value``, the input must have one row per basket and item. Set ``materialise=False``
        for baskets that will be read only once. An initial pass over the keys detects wide baskets;
        set ``few_items=True`` to skip it when there are too few distinct items to form one.
        """
        _validate_key(key)
        value_cols = [col(value).alias("value")] if value else []
        item_rows = df.select(
            *key, col(item_col).cast("string").alias("item"), *value_cols
        )
        # Unlike ``dropna``, this predicate is pushed down to the file scan.
        item_rows = item_rows.where(
            " AND ".join(f"`{name}` IS NOT NULL" for name in [*key, "item"])
        )

        narrow_rows, wide, wide_count = (
            (item_rows, None, 0) if few_items else _split_wide_baskets(item_rows, key)
        )
        baskets = cls(
            key, _collect_basket_items(narrow_rows, key), wide.df if wide else None
        )
        if wide:
            baskets.wide_table = wide
        if materialise:
            narrow = stage(
                baskets.narrow, pair_rows="sum(size(items) * size(items)) / 2"
            )
            baskets.narrow, baskets.pair_rows = narrow.df, narrow.metrics["pair_rows"]
            baskets.count = narrow.rows + wide_count
            logger.info(
                "built %d baskets by %s, %d of them wide",
                baskets.count,
                key,
                wide_count,
            )
        return baskets

    @classmethod
    def from_arrays(cls, df: DataFrame, key: Sequence[str], items_col: str) -> Baskets:
        """Build baskets from rows that each have a unique, non-null key and an array of ids."""
        _validate_key(key)
        canonical_df = df.select(
            *key,
            canonicalize_itemset(col(items_col).cast("array<string>")).alias("items"),
        )
        is_wide = f"size(items) > {limits.WIDE_BASKET_ITEMS}"
        staged = stage(
            canonical_df.where("size(items) > 0"), wide=f"count_if({is_wide})"
        )
        baskets = cls(key, staged.df.where(f"NOT {is_wide}"))
        if staged.metrics["wide"]:
            baskets.wide = staged.df.where(is_wide).select(
                *key, expr("explode(items) AS item")
            )
        baskets.count = staged.rows
        return baskets

    @classmethod
    def only_wide(cls, item_rows: DataFrame, key: Sequence[str]) -> Baskets:
        """Build baskets entirely in the wide layout from distinct rows of the key and ``item``."""
        wide = stage(item_rows.select(*key, "item"))
        baskets = cls(
            key,
            _collect_basket_items(wide.df.limit(0), key),
            wide.df if wide.rows else None,
        )
        baskets.wide_table = wide
        return baskets

    @cached_property
    def count(self) -> int:
        """The number of baskets."""
        return self.sizes().count()

    @property
    def has_values(self) -> bool:
        return "values" in self.narrow.columns

    def cells(self) -> DataFrame:
        """Return one row per basket and item, with the key and ``item``."""
        item_rows = self.narrow.select(*self.key, expr("explode(items) AS item"))
        return (
            item_rows
            if self.wide is None
            else item_rows.union(self.wide.select(*self.key, "item"))
        )

    def sizes(self) -> DataFrame:
        """Return one row per basket, with the key and ``basket_size``."""
        sizes = self.narrow.select(
            *self.key, expr("bigint(size(items)) AS basket_size")
        )
        return sizes if self.wide is None else sizes.union(self.wide_sizes.df)

    @cached_property
    def wide_table(self) -> StagedTable:
        """``wide`` staged with size statistics for joins. Requires at least one wide basket."""
        return stage(self.wide)

    @cached_property
    def wide_sizes(self) -> StagedTable:
        """The key and ``basket_size`` of each wide basket. Requires at least one wide basket."""
        return stage(self.wide.groupBy(*self.key).agg(expr("count(*) AS basket_size")))

    def sized_wide_cells(self) -> DataFrame:
        """Return the key, ``item`` and ``basket_size`` of wide baskets. Requires at least one."""
        return join_staged_table(
            self.wide.select(*self.key, "item"), self.wide_sizes, self.key
        )

    def arrays(self) -> DataFrame:
        """Return the key and ``items`` of every basket, even wide ones. For output, not mining."""
        arrays = self.narrow.select(*self.key, "items")
        if self.wide is None:
            return arrays
        return arrays.union(_collect_basket_items(self.wide.drop("value"), self.key))

    def where(self, condition: Column | str) -> Baskets:
        """Filter baskets by a condition on their key columns."""
        return self._each_form(lambda df: df.where(condition), self.key)

    def labelled(self, name: str, label: Column) -> Baskets:
        """Add a key column derived from the others, such as a month, to mine or count by.

        A generator such as ``explode`` duplicates the basket once per generated label.
        """
        key = [*self.key, name]
        _validate_key(key)

        def add_label(df: DataFrame) -> DataFrame:
            non_key_cols = [column for column in df.columns if column not in key]
            return df.select(*self.key, label.alias(name), *non_key_cols)

        return self._each_form(add_label, key)

    def larger_than(self, size: float) -> Baskets:
        """Return the baskets with strictly more than ``size`` distinct items."""
        wide = self.wide
        if wide is not None:
            large_baskets = self.wide_sizes.where(col("basket_size") > size)
            wide = join_staged_table(wide, large_baskets, self.key, "left_semi")
        return Baskets(
            self.key, self.narrow.where(F.size("items") > size), wide, self.pair_rows
        )

    def narrowed(self, max_items: int) -> Baskets:
        """Move baskets larger than ``max_items`` to the wide layout. Values are not supported."""
        is_wide = F.size("items") > max_items
        wide_baskets = Baskets(self.key, self.narrow.where(is_wide), self.wide)
        baskets = Baskets.only_wide(wide_baskets.cells(), self.key)
        baskets.narrow = self.narrow.where(~is_wide)
        return baskets

    def restricted_to(self, items: StagedTable, by: Sequence[str] = ()) -> Baskets:
        """Keep only the listed ``item`` values (per ``by`` group) and drop empty baskets."""
        join_keys = [*by, "item"]
        allowed_items = items.select(*join_keys)
        explode_expr = "explode(items) AS item"
        if self.has_values:
            explode_expr = "inline(arrays_zip(items, values)) AS (item, value)"
        item_rows = join_staged_table(
            self.narrow.select(*self.key, expr(explode_expr)),
            allowed_items,
            join_keys,
            "left_semi",
        )
        wide = self.wide
        if wide is not None:
            wide = checkpoint_reliably(
                join_staged_table(wide, allowed_items, join_keys, "left_semi").select(
                    *wide.columns
                )
            )
        return Baskets(
            self.key,
            checkpoint_reliably(_collect_basket_items(item_rows, self.key)),
            wide,
            self.pair_rows,
        )

    def _each_form(
        self, transform: Callable[[DataFrame], DataFrame], key: Sequence[str]
    ) -> Baskets:
        wide = None if self.wide is None else transform(self.wide)
        return Baskets(key, transform(self.narrow), wide, self.pair_rows)


def _validate_key(key: Sequence[str]) -> None:
    if conflicts := _RESERVED_NAMES.intersection(key):
        raise ValueError(
            f"rename the key columns {sorted(conflicts)}: operators use these names"
        )


def _split_wide_baskets(
    item_rows: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, StagedTable | None, int]:
    """Return the narrow basket rows, deduplicated wide basket rows and wide basket count."""
    # Counting rows before deduplication is cheap and usually rules out any wide baskets.
    candidate_keys = _find_hot_keys(item_rows, key)
    if not candidate_keys.rows:
        return item_rows, None, 0
    distinct_rows = stage(
        join_staged_table(item_rows, candidate_keys, key, "left_semi").distinct()
    )
    wide_keys = _find_hot_keys(distinct_rows.df, key)
    if not wide_keys.rows:
        return item_rows, None, 0
    if wide_keys.rows < candidate_keys.rows:
        distinct_rows = stage(
            join_staged_table(distinct_rows.df, wide_keys, key, "left_semi")
        )
    return (
        join_staged_table(item_rows, wide_keys, key, "left_anti"),
        distinct_rows,
        wide_keys.rows,
    )


def _find_hot_keys(item_rows: DataFrame, key: Sequence[str]) -> StagedTable:
    counts = item_rows.groupBy(*key).agg(expr("count(*) AS _rows_of_key"))
    return stage(
        counts.where(f"_rows_of_key > {limits.WIDE_BASKET_ITEMS}").select(*key)
    )


def _collect_basket_items(item_rows: DataFrame, key: Sequence[str]) -> DataFrame:
    if "value" not in item_rows.columns:
        return item_rows.groupBy(*key).agg(
            expr("sort_array(collect_set(item)) AS items")
        )
    sorted_structs = "sort_array(collect_list(struct(item, value)))"
    return item_rows.groupBy(*key).agg(
        expr(f"{sorted_structs}.item AS items"),
        expr(f"{sorted_structs}.value AS values"),
    )
