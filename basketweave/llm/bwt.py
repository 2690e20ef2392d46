"""Find repeats of a minimum length in one text shard using its Burrows-Wheeler transform (BWT).

The longest common prefix (LCP) array is built with the breadth-first interval expansion of Beller,
Gog, Ohlebusch and Schnattinger (2013), stopping at the minimum length. A shard is treated as a
cyclic string of 9-bit symbols.
"""

import numpy as np

from basketweave.llm.batches import concat_ranges, find_run_starts

_SYMBOL_BITS = 9


def build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return suffix offsets sorted by at least the first ``depth`` symbols, via prefix doubling."""
    keys = np.zeros(len(text), np.int64)
    prefix_length = 4
    for shift in range(prefix_length):
        keys = keys << _SYMBOL_BITS | np.roll(text, -shift)
    ranks = np.zeros(len(text), np.int32)
    while True:
        order, keys = _sort_with_indices(keys)
        if prefix_length >= depth:
            return order
        ranks[order[0]] = 0
        ranks[order[1:]] = np.cumsum(keys[1:] != keys[:-1], dtype=np.int32)
        keys = ranks.astype(np.int64)
        keys <<= len(text).bit_length()
        keys |= np.roll(ranks, -prefix_length)
        prefix_length *= 2


def build_lcp_array(bwt: np.ndarray, limit: int) -> np.ndarray:
    """Return the LCP length of each sorted suffix and its predecessor, capped at ``limit``.

    Suffixes that share a prefix form an interval. Step ``length`` extends every queued interval
    backwards by each symbol that precedes it. If the LCP value at the end of a new interval is
    still unset, it is set to ``length`` and the interval is queued for the next step; otherwise the
    interval is dropped. Entries still unset after ``limit`` steps have an LCP of at least ``limit``.
    """
    index = _RunLengthIndex(bwt)
    lcp = np.full(len(bwt) + 1, limit, np.int32)
    lcp[0] = 0
    starts = np.array([0])
    stops = np.array([len(bwt)])
    for length in range(limit):
        starts, stops = index.extend(starts, stops)
        unset_idx = np.flatnonzero(lcp[stops] == limit)
        if not len(unset_idx):
            break
        starts = starts[unset_idx]
        stops = stops[unset_idx]
        lcp[stops] = length
    return lcp[:-1]


class _RunLengthIndex:
    """Backward search index over a run-length encoded BWT; repetitive text produces long runs."""

    def __init__(self, bwt: np.ndarray):
        self._start = find_run_starts(bwt)
        lengths = np.diff(self._start, append=len(bwt))
        self._stop = self._start + lengths
        self._run_at = np.repeat(np.arange(len(lengths)), lengths)

        symbols = bwt[self._start]
        order = np.argsort(symbols, kind="stable")
        # LF-mapping offset: added to a row index to extend its suffix by the preceding symbol.
        self._jump = np.empty_like(order)
        self._jump[order] = np.cumsum(lengths[order]) - self._stop[order]

        same_symbol = symbols[order[1:]] == symbols[order[:-1]]
        prev_runs = order[:-1][same_symbol]
        next_runs = order[1:][same_symbol]
        self._previous = np.full(len(order), -1)
        self._next = np.full(len(order), len(order))
        self._previous[next_runs], self._next[prev_runs] = prev_runs, next_runs

    def extend(
        self, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all one-symbol backward extensions of disjoint intervals, in ascending order.

        A symbol's first run in an interval gives the new start, and its last run the new stop.
        """
        first_run = self._run_at[starts]
        last_run = self._run_at[stops - 1]
        counts = last_run - first_run + 1
        runs = concat_ranges(first_run, counts)
        interval_idx = np.repeat(np.arange(len(counts)), counts)
        start_idx = np.flatnonzero(self._previous[runs] < first_run[interval_idx])
        stop_idx = np.flatnonzero(self._next[runs] > last_run[interval_idx])
        start_runs = runs[start_idx]
        stop_runs = runs[stop_idx]
        new_starts = (
            np.maximum(self._start[start_runs], starts[interval_idx[start_idx]])
            + self._jump[start_runs]
        )
        new_stops = (
            np.minimum(self._stop[stop_runs], stops[interval_idx[stop_idx]])
            + self._jump[stop_runs]
        )
        return np.sort(new_starts), np.sort(new_stops)


def _sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort indices and sorted keys, packing indices into the low bits when they fit."""
    index_bits = len(keys).bit_length()
    if int(keys.max()).bit_length() + index_bits > 63:
        order = np.argsort(keys)
        return order, keys[order]
    packed = keys << index_bits
    packed |= np.arange(len(keys))
    packed.sort()
    order = packed & (2**index_bits - 1)
    packed >>= index_bits
    return order, packed
