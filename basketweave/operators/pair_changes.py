"""Incremental pair support deltas for items added to or removed from baskets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct

from basketweave.grouping import repartition_and_aggregate
from basketweave.operators.baskets import Baskets
from basketweave.operators.tiling import skew_join
from basketweave.staging import checkpoint_reliably


def compute_pair_deltas(
    cells: DataFrame, key: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the non-zero ``support`` delta of each pair ``first < second``, per ``by`` group.

    ``cells`` contains every ``item`` of the changed baskets, with flags for its presence ``before``
    and ``after`` the change. Only added or removed items are paired with the others; wide baskets
    use a tiled skew join for this.
    """
    present_cells = cells.where("before OR after").withColumn(
        "state", struct("before", "after")
    )
    baskets = Baskets.from_rows(
        present_cells, key, "item", value="state", materialise=False
    )
    pairs = (
        checkpoint_reliably(baskets.narrow.select(*by, "items", "values"))
        .select(*by, expr("arrays_zip(items, values) AS basket"))
        .select(*by, "basket", expr("inline(basket) AS (moved, change)"))
        .where("change.before != change.after")
        .select(*by, "moved", "change", expr("inline(basket) AS (item, value)"))
    )
    if baskets.wide is not None:
        changed_cells = baskets.wide.where("value.before != value.after")
        changed_cells = changed_cells.withColumnsRenamed(
            {"item": "moved", "value": "change"}
        )
        pairs = pairs.union(
            skew_join(changed_cells, baskets.wide_table, key).select(*pairs.columns)
        )

    pair_cols = expr("least(moved, item) AS first"), expr(
        "greatest(moved, item) AS second"
    )
    delta_sql = (
        "int(change.after AND value.after) - int(change.before AND value.before)"
    )
    deltas = (
        pairs.where("value.before = value.after OR moved < item")
        .select(*by, *pair_cols, expr(f"{delta_sql} AS support"))
        .where("support != 0")
    )
    net_delta = expr("sum(support) AS support")
    return repartition_and_aggregate(deltas, [*by, "first", "second"], net_delta).where(
        "support != 0"
    )
