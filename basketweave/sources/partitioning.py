"""Partitioning schemes for stored tables. Each partition is read and compacted independently."""

from dataclasses import dataclass

from basketweave import limits


@dataclass(frozen=True)
class Partitioning:
    """An SQL ``expression`` over one key ``column`` that computes a row's partition number."""

    column: str
    expression: str


def by_hash(column: str, prefix: int | None = None) -> Partitioning:
    """Hash a column, or its first ``prefix`` characters, into ``limits.TABLE_BUCKETS`` buckets."""
    hash_input = f"`{column}`" if prefix is None else f"left(`{column}`, {prefix})"
    return Partitioning(column, f"pmod(xxhash64({hash_input}), {limits.TABLE_BUCKETS})")


def by_days(column: str, days: int = 7) -> Partitioning:
    """Partition a date column into intervals of ``days`` days, numbered from the Unix epoch."""
    return Partitioning(column, f"floor(unix_date(`{column}`) / {days})")
