"""Partition items into load-balanced zones so that each basket spans few zones.

This is balanced hypergraph partitioning by local search on the probabilistic fanout (Kabiljo et
al., 2017). Each pass over the baskets picks a preferred zone for every item: the one its baskets
already touch most. Zones are filled to capacity in order of preference strength, and overflow items
are assigned to zones with spare capacity.
"""

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr, inline, lit, when, zip_with

from basketweave.operators.baskets import Baskets
from basketweave.operators.ordering import with_row_number, with_exclusive_prefix_sum
from basketweave.operators.supports import item_supports
from basketweave.staging import StagedTable, join_staged_table, stage, written

# In each pass, one in this many items prefers its current zone, so that co-occurring items do not
# oscillate between zones.
_ONE_STAYS_IN = 8


def assign_zones(baskets: Baskets, zones: int, passes: int = 7) -> DataFrame:
    """Return each ``item`` with its ``support`` and its zero-based ``zone``.

    Excluding its most frequent item, a zone's total support is at most an equal share of the total.
    """
    ranked = with_row_number(item_supports(baskets), [desc("support"), "item"])
    assignments = stage(
        ranked.selectExpr("item", "support", f"int((place - 1) % {zones}) AS zone")
    )
    for pass_index in range(passes if assignments.rows else 0):
        preferences = _select_preferred_zones(
            _compute_zone_affinities(baskets, assignments, zones), zones, pass_index
        )
        assignments = stage(written(_assign_within_capacity(preferences, zones)))
    return assignments.df


def _compute_zone_affinities(
    baskets: Baskets, assignments: StagedTable, zones: int
) -> DataFrame:
    """Compute, per item and zone, the mean probability that the rest of a basket touches the zone."""
    zone_counts = ", ".join(f"count_if(zone = {zone})" for zone in range(zones))
    zone_counts = expr(f"array({zone_counts}) AS counts")
    zone_lookup = assignments.select("item", "zone")
    narrow = join_staged_table(
        Baskets(baskets.key, baskets.narrow).cells(), zone_lookup, ["item"]
    )
    item_zones = expr("collect_list(struct(item, zone)) AS held")
    basket_items = (
        narrow.groupBy(*baskets.key)
        .agg(zone_counts, item_zones)
        .select("counts", inline("held"))
    )
    if baskets.wide is not None:
        wide = join_staged_table(baskets.wide, zone_lookup, ["item"])
        wide = join_staged_table(
            wide, stage(wide.groupBy(*baskets.key).agg(zone_counts)), baskets.key
        )
        basket_items = basket_items.union(wide.select(*basket_items.columns))
    affinities = ", ".join(
        f"avg(1 - pow(0.5, counts[{z}] - int(zone = {z})))" for z in range(zones)
    )
    return basket_items.groupBy("item", "zone").agg(
        expr("count(*) AS support"), expr(f"array({affinities}) AS pulls")
    )


def _select_preferred_zones(
    affinities: DataFrame, zones: int, pass_index: int
) -> DataFrame:
    """Select the ``zone`` where each item's affinity most exceeds that zone's weighted mean.

    The ``keenness`` column holds the strength of the preference.
    """
    mean_affinities = ", ".join(
        f"sum(pulls[{zone}] * support) / sum(support)" for zone in range(zones)
    )
    staged = stage(affinities, usual=f"array({mean_affinities})")
    gains = zip_with(
        "pulls", lit(staged.metrics["usual"]), lambda affinity, mean: affinity - mean
    )
    prefers_current = f"pmod(xxhash64(item, {pass_index}), {_ONE_STAYS_IN}) = 0"
    preferred_zone = expr(
        f"if({prefers_current}, zone, int(array_position(gains, array_max(gains))) - 1)"
    )
    priority = (
        f"gains[zone] - aggregate(gains, 0D, (a, b) -> a + b) / {zones} AS keenness"
    )
    preferences = staged.df.withColumn("gains", gains).withColumn(
        "zone", preferred_zone
    )
    return preferences.selectExpr("item", "support", "zone", priority)


def _assign_within_capacity(preferences: DataFrame, zones: int) -> DataFrame:
    """Assign items to their preferred zone up to its capacity, and redistribute the overflow.

    Loads are scaled by ``zones`` to keep the arithmetic in integers.
    """
    demand = dict(preferences.groupBy("zone").sum("support").collect())
    capacity = sum(demand.values())
    loads = [zones * demand.get(zone, 0) for zone in range(zones)]
    # Items at or past a zone's limit overflow. The overflow from all zones is concatenated and
    # distributed over the spare capacity in zone order.
    limits = [start + capacity for start in accumulate(loads, initial=0)]
    overflow_starts = [0, *accumulate(max(0, load - capacity) for load in loads)]
    spare_capacity_ends = accumulate(max(0, capacity - load) for load in loads)

    excess = col("total_before") * zones - lit(limits)[col("zone")]
    overflow_offset = excess + lit(overflow_starts)[col("zone")]
    fallback_zone = sum(
        (overflow_offset >= end).cast("int") for end in spare_capacity_ends
    )
    running_totals = with_exclusive_prefix_sum(
        preferences, ["zone", desc("keenness"), "item"], "support"
    )
    zone = when(excess < 0, col("zone")).otherwise(fallback_zone)
    return running_totals.select("item", "support", zone.alias("zone"))
