"""Set containment join: find the baskets that contain each of many itemsets.

To avoid a cross join, each itemset is indexed by its two rarest items. Equi-joins find the baskets
that contain both, and only those candidates are checked for the remaining items.

When there are too many itemsets to broadcast, a shuffle join is used. Items on both sides are then
encoded as integers, rarest first, and each exploded basket row keeps only the codes greater than
its join key.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    size,
)

from basketweave.functions.itemsets import canonicalize_itemset, is_subset
from basketweave.operators.baskets import Baskets
from basketweave.operators.ordering import with_row_number
from basketweave.operators.pairs import match_wide_baskets
from basketweave.operators.supports import AggregationSpec, item_supports
from basketweave.staging import (
    StagedTable,
    checkpoint_reliably,
    join_staged_table,
    shuffle_join,
    stage,
)


def as_itemsets(df: DataFrame, column: str) -> DataFrame:
    """Replace a raw array column with canonical ``items``, dropping null and empty arrays."""
    other_cols = [name for name in df.columns if name != column]
    return df.select(*other_cols, canonicalize_itemset(column).alias("items")).where(
        "size(items) > 0"
    )


def containing(
    baskets: Baskets, itemsets: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per (basket, itemset) pair where the basket contains the itemset.

    Args:
        baskets: The baskets to search.
        itemsets: Canonical ``items`` arrays of any size, plus any other columns. Rows are
            deduplicated and empty itemsets match nothing.
        by: Basket key columns also present in ``itemsets``. An itemset is only matched against
            baskets in the same group.

    Returns:
        The basket key and the columns of ``itemsets``. If the baskets have values, ``values``
        holds the value of each item in the itemset, in item order.
    """
    return ItemsetIndex(itemsets, baskets, by).matches(baskets)


def count_supports(
    baskets: Baskets,
    itemsets: DataFrame,
    by: Sequence[str] = (),
    keep_absent: bool = False,
    many: bool = False,
) -> DataFrame:
    """Compute ``support`` for each distinct row of ``itemsets``, replacing any existing value.

    Itemsets found in no basket are dropped, or kept with a support of 0 if ``keep_absent`` is set.
    Set ``many`` when the number of itemsets grows with the data, so they are never broadcast.
    """
    itemsets = itemsets.drop("support")
    if not keep_absent:
        if many:
            return _ShuffledItemsetIndex(itemsets, baskets, by).own_supports()
        return ItemsetIndex(itemsets, baskets, by).supports(baskets)
    supports = count_supports(baskets, itemsets, by, many=many)
    zero_supports = itemsets.withColumn("support", lit(0))
    return AggregationSpec().total(
        supports.unionByName(zero_supports), *itemsets.columns
    )


class ItemsetIndex:
    """Itemsets indexed by their rarest items in ``baskets``, for matching any subset of baskets."""

    def __init__(self, itemsets: DataFrame, baskets: Baskets, by: Sequence[str] = ()):
        self._by = list(by)
        self._columns = [column for column in itemsets.columns if column not in by]
        supports = item_supports(baskets, AggregationSpec(by))
        self._rarity = supports.select(*by, "item", expr("support AS _rarity"))
        self._filed = self._file(itemsets)

    def matches(self, baskets: Baskets) -> DataFrame:
        """See :func:`containing`."""
        return self._numbered_matches(baskets).drop("_set")

    def supports(
        self, baskets: Baskets, *aggregates: Column, keys_only: bool = False
    ) -> DataFrame:
        """Return each matched itemset with its ``support`` and extra aggregates over its matches.

        Set ``keys_only`` to skip a join when the aggregates only read basket key columns.
        """
        matches = self._numbered_matches(
            baskets, described=bool(aggregates) and not keys_only
        )
        counts = matches.groupBy("_set")
        counts = counts.agg(expr("count(*) AS support"), *aggregates)
        enriched = join_staged_table(counts, self._filed, ["_set"])
        return enriched.select(*self._by, *self._columns, *counts.columns[1:])

    def _file(self, itemsets: DataFrame) -> StagedTable:
        return stage(_index_by_rarest_items(itemsets, self._rarity, self._by))

    def _numbered_matches(self, baskets: Baskets, described: bool = True) -> DataFrame:
        """Return the basket key and ``_set`` ID of each match.

        If ``described`` is set, also include the itemset's columns and any item values.
        """
        columns = [*baskets.key, "_set", *(self._columns if described else ())]
        with_values = described and baskets.has_values
        if self._filed.small:
            matches = self._matches_in_place(baskets)
        else:
            matches = self._coded.matches(baskets)
            if described:
                matches = join_staged_table(
                    matches, self._filed.select("_set", *self._columns), ["_set"]
                )
            if with_values:
                matches = shuffle_join(
                    matches, _narrow_basket_items(baskets), baskets.key
                )
        if with_values:
            value_expr = "element_at(values, int(array_position(_held, member)))"
            columns.append(expr(f"transform(items, member -> {value_expr}) AS values"))
        matches = matches.select(*columns)
        if baskets.wide is None:
            return matches
        return matches.union(self._wide_matches(baskets).select(*matches.columns))

    @cached_property
    def _headings(self) -> StagedTable:
        return self._filed.view(
            self._filed.df.select(*self._by, "item", "partner").distinct()
        )

    @cached_property
    def _coded(self) -> "_CodedSets":
        return _CodedSets(self._filed, self._rarity, self._by)

    def _matches_in_place(self, baskets: Baskets) -> DataFrame:
        basket_items = _narrow_basket_items(baskets).withColumn(
            "item", explode("_held")
        )
        candidates = join_staged_table(
            basket_items, self._headings, [*self._by, "item"]
        )
        candidates = candidates.where(
            "item = partner OR array_contains(_held, partner)"
        )
        return self._filed_under(candidates).where(is_subset("_rest", "_held"))

    def _wide_matches(self, baskets: Baskets) -> DataFrame:
        match_cols = [*baskets.key, "_set", *self._columns]
        candidates = match_wide_baskets(self._headings.df, baskets, self._by)
        required_items = self._filed_under(candidates).select(
            *match_cols, expr("explode(items) AS item")
        )
        aggregates = [expr("count(*) AS _found")]
        if baskets.has_values:
            aggregates.append(
                expr("sort_array(collect_list(struct(item, value))).value AS values")
            )
        return (
            join_staged_table(
                required_items, baskets.wide_table, [*baskets.key, "item"]
            )
            .groupBy(*match_cols)
            .agg(*aggregates)
            .where("_found = size(items)")
            .drop("_found")
        )

    def _filed_under(self, candidates: DataFrame) -> DataFrame:
        return join_staged_table(
            candidates, self._filed, [*self._by, "item", "partner"]
        )


class _ShuffledItemsetIndex(ItemsetIndex):
    """Index that counts support in the baskets it was built for and never broadcasts itemsets."""

    def __init__(self, itemsets: DataFrame, baskets: Baskets, by: Sequence[str]):
        self._baskets = baskets
        super().__init__(itemsets, baskets, by)

    def own_supports(self) -> DataFrame:
        """Return each matched itemset with its ``support``, reusing item counts for singletons."""
        singletons = self._sets.df.where("size(items) = 1").withColumn(
            "item", col("items")[0]
        )
        singletons = shuffle_join(singletons, self._rarity, [*self._by, "item"])
        counts = self._coded.counts(self._baskets).union(
            singletons.select("_set", "_rarity")
        )
        if self._baskets.wide is not None:
            counts = counts.union(
                self._wide_matches(self._baskets).selectExpr("_set", "1L")
            )
        # Both sides have one row per itemset, so the join can reuse the aggregation's partitioning.
        enriched = (
            AggregationSpec()
            .total(counts, "_set")
            .join(self._sets.df.hint("merge"), "_set")
        )
        return enriched.select(*self._by, *self._columns, "support")

    def _file(self, itemsets: DataFrame) -> StagedTable:
        """Stage the itemsets, indexing by rarest items only if there are wide baskets.

        Narrow baskets do not need the index because encoding already ranks each itemset's items.
        """
        itemsets_with_id = itemsets.distinct().withColumn(
            "_set", monotonically_increasing_id()
        )
        self._sets = stage(itemsets_with_id).shuffled()
        self._rarity = checkpoint_reliably(self._rarity)
        multi_item_sets = self._sets.where("size(items) > 1")
        return (
            multi_item_sets
            if self._baskets.wide is None
            else super()._file(multi_item_sets.df).shuffled()
        )


class _CodedSets:
    """Dictionary-encoded itemsets, with one integer code per (group, item), rarest first."""

    def __init__(self, sets: StagedTable, item_counts: DataFrame, by: Sequence[str]):
        self._item = [*by, "item"]
        exploded = sets.df.withColumnRenamed("item", "_head").withColumn(
            "_size", size("items")
        )
        exploded = exploded.withColumn("item", explode("items"))
        # If the itemsets are not indexed, any item could be the rarest in its itemset.
        is_rarest = "item = _head" if "_head" in exploded.columns else "true"
        distinct_items = exploded.groupBy(*self._item).agg(
            expr(f"bool_or({is_rarest}) AS _heads")
        )
        ranked = with_row_number(
            shuffle_join(distinct_items, item_counts, self._item),
            ["_rarity", *self._item],
        )
        self._codes = stage(
            ranked.select(*self._item, "_heads", expr("place AS _code"))
        )

        encoded = join_staged_table(exploded, self._codes, self._item).groupBy(
            "_set", "_size"
        )
        encoded = encoded.agg(expr("sort_array(collect_list(_code)) AS _codes"))
        self._sets = stage(
            encoded.where("size(_codes) = _size").selectExpr(
                "_set",
                "_codes[0] AS _first",
                "coalesce(get(_codes, 1), _codes[0]) AS _second",
                "slice(_codes, 3, size(_codes)) AS _rest",
            )
        )

    def tails(self, baskets: Baskets) -> DataFrame:
        """Explode narrow baskets by itemset ``_first`` code, keeping greater codes in ``_tail``."""
        basket_items = baskets.narrow.select(
            *baskets.key, expr("explode(items) AS item")
        )
        encoded = join_staged_table(basket_items, self._codes, self._item).groupBy(
            *baskets.key
        )
        encoded = encoded.agg(
            expr("sort_array(collect_list(_code)) AS _tail"),
            expr("collect_list(if(_heads, _code, NULL)) AS _first"),
        )
        return _advance_tail(encoded.withColumn("_first", explode("_first")), "_first")

    def matches(self, baskets: Baskets) -> DataFrame:
        """Return the basket key and ``_set`` ID for each itemset contained in a narrow basket."""
        prefix_matches = join_staged_table(
            self.tails(baskets), self._headings, ["_first"]
        )
        prefix_matches = prefix_matches.where(
            "_first = _second OR array_contains(_tail, _second)"
        )
        candidates = join_staged_table(
            _advance_tail(prefix_matches, "_second"), self._sets, ["_first", "_second"]
        )
        return candidates.where(is_subset("_rest", "_tail")).select(
            *baskets.key, "_set"
        )

    def counts(self, baskets: Baskets) -> DataFrame:
        """Return partial ``support`` counts over narrow baskets per ``_set`` of two or more items.

        ``_tail`` is kept only where an itemset extends past its two-item prefix, and identical rows
        are pre-aggregated before the join to the itemsets. The cost of a hot prefix therefore
        scales with its number of distinct tails rather than its number of baskets.
        """
        prefix_cols = ["_first", "_second"]
        has_suffix = expr("bool_or(size(_rest) > 0) AS _goes_on")
        prefixes = stage(self._sets.df.groupBy(*prefix_cols).agg(has_suffix))
        prefix_matches = join_staged_table(
            self.tails(baskets).where("size(_tail) > 0"), prefixes, ["_first"]
        )
        tail_counts = (
            _advance_tail(
                prefix_matches.where("array_contains(_tail, _second)"), "_second"
            )
            .groupBy(*prefix_cols, expr("if(_goes_on, _tail, array()) AS _tail"))
            .agg(expr("count(*) AS support"))
        )
        candidates = shuffle_join(tail_counts, self._sets.df, prefix_cols)
        return candidates.where(is_subset("_rest", "_tail")).select("_set", "support")

    @cached_property
    def _headings(self) -> StagedTable:
        return stage(self._sets.df.select("_first", "_second").distinct())


def _advance_tail(df: DataFrame, code_col: str) -> DataFrame:
    """Trim ``_tail`` up to and including the code in ``code_col``, if present."""
    start = f"int(array_position(_tail, {code_col})) + 1"
    return df.withColumn("_tail", expr(f"slice(_tail, {start}, size(_tail))"))


def _narrow_basket_items(baskets: Baskets) -> DataFrame:
    return baskets.narrow.withColumnRenamed("items", "_held")


def _index_by_rarest_items(
    itemsets: DataFrame, item_counts: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Split each itemset into its rarest ``item``, second-rarest ``partner`` and the ``_rest``.

    For singletons, ``partner`` equals ``item``. Itemsets with an item found in no basket are
    dropped. Exploded rows are keyed by a hash of the itemset, so the full array is not shuffled
    once per item. An existing ``_set`` ID is used instead of the hash when available.
    """
    other_cols = [
        column for column in itemsets.columns if column not in ("items", "_set")
    ]
    digest_expr = "sha2(to_json(items), 256)"
    id_expr = "monotonically_increasing_id()"
    if "_set" in itemsets.columns:
        digest_expr, id_expr = "_set", "_digest"
    exploded = itemsets.select(
        "*", expr(f"{digest_expr} AS _digest"), expr("size(items) AS _size")
    ).select(*other_cols, "_digest", "_size", expr("explode(items) AS item"))
    ranked = (
        shuffle_join(exploded, item_counts, [*by, "item"])
        .groupBy(*other_cols, "_digest", "_size")
        .agg(expr("sort_array(collect_set(struct(_rarity, item))).item AS _ranked"))
        .where("size(_ranked) = _size")
    )
    return ranked.select(
        *other_cols,
        expr(f"{id_expr} AS _set"),
        expr("sort_array(_ranked) AS items"),
        expr("_ranked[0] AS item"),
        expr("coalesce(get(_ranked, 1), _ranked[0]) AS partner"),
        expr("slice(_ranked, 3, _size) AS _rest"),
    )
