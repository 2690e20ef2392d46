"""Find the smallest itemset that uniquely identifies each basket.

An itemset identifies a basket when no other basket (a ``rival``) contains it, so this is a minimum
hitting set problem. Candidates are extended one item at a time, and only with items missing from
one of their rivals, since any identifying superset must add such an item. A near-duplicate basket
therefore leaves one or two branches to search instead of all subsets. Candidates are deduplicated
across baskets before counting, and the baskets that contain them are never enumerated.

One or two items identify most baskets. Those itemsets are found by counting items and ID-encoded
pairs, so the search, which is far more expensive per itemset, runs only for wide baskets and the
few that need more items.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    monotonically_increasing_id,
    when,
)

from basketweave import limits
from basketweave.operators.baskets import Baskets
from basketweave.operators.containment import ItemsetIndex, count_supports
from basketweave.operators.ordering import with_row_number
from basketweave.operators.pairs import (
    encode_baskets,
    count_pair_supports,
    match_wide_baskets,
)
from basketweave.operators.supports import Measure, AggregationSpec, item_supports
from basketweave.operators.tiling import skew_join
from basketweave.staging import (
    StagedTable,
    checkpoint_reliably,
    join_staged_table,
    shuffle_join,
    stage,
    estimate_in_memory_task_count,
    written,
)

_PAIR_COLUMNS = ["first", "second"]


def find_identifying_sets(baskets: Baskets) -> DataFrame:
    """Return each basket's key, ``basket_size``, ``crowd`` and smallest identifying ``items``.

    The key must be a single column. ``crowd`` counts the baskets that are supersets of this one,
    including itself; if it exceeds 1, ``items`` is null. Ties are broken by item ID order.
    """
    search = _IdentifyingSetSearch(baskets)
    key = baskets.key
    # Pairs identify most baskets, so only the rest need a full containment check.
    wide_candidates = (
        [] if baskets.wide is None else [search.pairs(search.singles(baskets.wide)).df]
    )
    superset_counts = stage(
        _count_superset_baskets(
            baskets, stage(search.unsolved(baskets.sizes().select(*key)))
        )
    )
    identifiable = superset_counts.where("crowd = 1").select(*key)
    narrow = Baskets(
        key, join_staged_table(baskets.narrow, identifiable, key, "left_semi")
    )
    seeds = [
        search.singles(narrow.cells()),
        *(
            join_staged_table(df, identifiable, key, "left_semi")
            for df in wide_candidates
        ),
    ]
    frontier = stage(reduce(DataFrame.union, seeds))
    while frontier.rows:
        frontier = search.grow(frontier.df)
    result = shuffle_join(
        join_staged_table(baskets.sizes(), superset_counts, key, "left"),
        search.found(),
        key,
        "left",
    )
    return result.fillna(1, ["crowd"])


class _IdentifyingSetSearch:
    """Level-wise search for identifying itemsets.

    Each frontier row has a basket's key, ``items`` that do not yet identify it, and ``rival``, the
    key of another basket that contains them.
    """

    def __init__(self, baskets: Baskets):
        (self._key,) = baskets.key
        self._baskets = baskets
        basket_key = col(self._key)
        self._holders = [
            F.min(basket_key).alias("lowest"),
            F.max(basket_key).alias("highest"),
        ]
        agg_spec = AggregationSpec(
            measures=[
                Measure("lowest", basket_key, F.min),
                Measure("highest", basket_key, F.max),
            ]
        )
        items = with_row_number(item_supports(baskets, agg_spec), ["item"]).drop(
            "group_size"
        )
        self._items = stage(items.withColumnRenamed("place", "item_id"))
        unique_items = self._items.df.where("support = 1").groupBy(
            col("lowest").alias(self._key)
        )
        self._found = [
            checkpoint_reliably(unique_items.agg(expr("array(min(item)) AS items")))
        ]
        pairs = _find_first_unique_pairs(baskets, self._items.where("support > 1"))
        self._found.append(checkpoint_reliably(self.unsolved(pairs)))

    def found(self) -> DataFrame:
        return reduce(DataFrame.union, self._found)

    def singles(self, cells: DataFrame) -> DataFrame:
        """Return a frontier row for each cell whose item also occurs in another basket."""
        shared_items = self._items.where("support > 1").select(
            "item", "lowest", "highest"
        )
        shared_cells = join_staged_table(cells, shared_items, ["item"])
        return shared_cells.select(
            self._key, array("item").alias("items"), self._rival()
        )

    def pairs(self, singletons: DataFrame) -> StagedTable:
        """Extend singletons in batches, so a large basket stops at its first identifying pair."""
        ranked = with_row_number(self.unsolved(singletons), ["items"], [self._key])
        ranked = stage(ranked, most="coalesce(max(place), 0)")
        frontiers = []
        offset = 0
        batch_end = limits.FIRST_PAIR_BLOCK
        while not frontiers or offset < ranked.metrics["most"]:
            batch = ranked.df.where(col("place").between(offset + 1, batch_end))
            frontiers.append(self.grow(self.unsolved(batch) if frontiers else batch))
            offset, batch_end = batch_end, 16 * batch_end
        if len(frontiers) == 1:
            return frontiers[0]
        return stage(
            self.unsolved(
                reduce(DataFrame.union, (frontier.df for frontier in frontiers))
            )
        )

    def grow(self, frontier: DataFrame) -> StagedTable:
        """Extend each itemset by each item that its rival lacks and that sorts after its first."""
        basket_keys = explode(array(self._key, "rival")).alias(self._key)
        cells = self._cells_of(frontier.select(basket_keys))
        rival_cells = cells.select(col(self._key).alias("rival"), "item")
        extensions = skew_join(frontier, cells, [self._key]).where("item > items[0]")
        extensions = join_staged_table(
            extensions, rival_cells, ["rival", "item"], "left_anti"
        )
        extended_items = expr("sort_array(array_append(items, item)) AS items")
        candidates = written(extensions.select(self._key, extended_items).distinct())
        index = ItemsetIndex(candidates.select("items").distinct(), self._baskets)
        return self._judge(
            candidates, index.supports(self._baskets, *self._holders, keys_only=True)
        )

    def _cells_of(self, keys: DataFrame) -> StagedTable:
        key = [self._key]
        distinct_keys = stage(keys.distinct())
        basket_dfs = (self._baskets.narrow, self._baskets.wide)
        filtered_dfs = (
            join_staged_table(df, distinct_keys, key, "left_semi")
            for df in basket_dfs
            if df is not None
        )
        return stage(Baskets(key, *filtered_dfs).cells())

    def _rival(self) -> Column:
        basket_key = col(self._key)
        min_key = col("lowest")
        max_key = col("highest")
        return (
            when(min_key != basket_key, min_key)
            .when(max_key != basket_key, max_key)
            .alias("rival")
        )

    def _judge(self, candidates: DataFrame, key_bounds: DataFrame) -> StagedTable:
        with_rivals = join_staged_table(
            candidates, stage(key_bounds), ["items"]
        ).select(self._key, "items", self._rival())
        identified = (
            with_rivals.where("rival IS NULL")
            .groupBy(self._key)
            .agg(F.min("items").alias("items"))
        )
        identified = stage(identified)
        self._found.append(identified.df)
        return stage(
            join_staged_table(with_rivals, identified, [self._key], "left_anti")
        )

    def unsolved(self, df: DataFrame) -> DataFrame:
        return shuffle_join(
            df, self.found().select(self._key), [self._key], "left_anti"
        )


def _find_first_unique_pairs(baskets: Baskets, items: StagedTable) -> DataFrame:
    """Return each narrow basket's first pair of ``items`` that occurs in no other basket.

    ``item_id`` must increase with the sort order of the items.
    """
    encoded = encode_baskets(baskets, items, [])
    if baskets.pair_rows:
        num_partitions = estimate_in_memory_task_count(
            encoded.sparkSession, baskets.pair_rows
        )
        encoded = encoded.repartition(num_partitions, *baskets.key)
    encoded = checkpoint_reliably(
        encoded.withColumn("_basket", monotonically_increasing_id())
    )
    agg_spec = AggregationSpec(measures=[Measure("_basket", col("_basket"), F.min)])
    unique_pairs = (
        count_pair_supports(encoded, agg_spec).where("support = 1").drop("support")
    )
    if baskets.wide is not None:
        unique_pairs = _exclude_wide_basket_pairs(
            checkpoint_reliably(unique_pairs), baskets, items
        )
    first_pairs = unique_pairs.groupBy("_basket").agg(
        expr("min(array(first, second)) AS _ids")
    )
    first_pairs = shuffle_join(first_pairs, encoded.drop("items"), ["_basket"])
    item_ids = first_pairs.select(*baskets.key, expr("explode(_ids) AS item_id"))
    decoded = join_staged_table(item_ids, items.select("item_id", "item"), ["item_id"])
    return decoded.groupBy(*baskets.key).agg(
        expr("sort_array(collect_list(item)) AS items")
    )


def _exclude_wide_basket_pairs(
    pairs: DataFrame, baskets: Baskets, items: StagedTable
) -> DataFrame:
    """Drop the ID pairs that occur in a wide basket, looking up baskets by the rarer item."""
    probe_pairs = pairs.select(*_PAIR_COLUMNS)
    wide_items = items.where("wide_support > 0")
    for pair_col in _PAIR_COLUMNS:
        sort_key = expr(f"struct(wide_support, item) AS _{pair_col}")
        probe_pairs = join_staged_table(
            probe_pairs,
            wide_items.select(col("item_id").alias(pair_col), sort_key),
            [pair_col],
        )
    probe_pairs = probe_pairs.selectExpr(
        *_PAIR_COLUMNS,
        "least(_first, _second).item AS item",
        "greatest(_first, _second).item AS partner",
    )
    matched_pairs = (
        match_wide_baskets(probe_pairs, baskets).select(*_PAIR_COLUMNS).distinct()
    )
    return shuffle_join(pairs, matched_pairs, _PAIR_COLUMNS, "left_anti")


def _count_superset_baskets(baskets: Baskets, query_keys: StagedTable) -> DataFrame:
    """Count the baskets that contain every item of each basket in ``query_keys``.

    Only a wide basket can be a superset of a wide basket.
    """
    (key,) = baskets.key
    narrow = join_staged_table(baskets.narrow, query_keys, [key], "left_semi")
    supports = stage(count_supports(baskets, narrow.select("items").distinct()))
    narrow_counts = join_staged_table(narrow, supports, ["items"]).select(
        key, col("support").alias("crowd")
    )
    if baskets.wide is None:
        return narrow_counts
    rival_cells = baskets.wide_table.select(col(key).alias("rival"), "item")
    query_cells = join_staged_table(
        baskets.sized_wide_cells(), query_keys, [key], "left_semi"
    )
    shared_cells = skew_join(query_cells, rival_cells, ["item"])
    supersets = (
        shared_cells.groupBy(key, "basket_size", "rival")
        .count()
        .where("count = basket_size")
    )
    return narrow_counts.union(supersets.groupBy(key).count())
