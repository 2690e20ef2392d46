"""Bit-sliced Hamming distance search that compares one fingerprint with 64 others at a time."""

import numpy as np

from basketweave.llm.batches import concat_ranges

_ALL_BITS_MASK = np.uint64(2**64 - 1)
_PLANES_BETWEEN_CHECKS = 8


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose blocks of 64: bit j of ``planes[p, b]`` is bit p of ``fingerprints[64 * b + j]``."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % 64))
    bits = _unpack_bits(padded).T.copy()
    return np.packbits(bits, axis=1, bitorder="little").view("<u8")


def find_hamming_pairs(
    fingerprints: np.ndarray, stops: np.ndarray, radius: int
) -> tuple[np.ndarray, ...]:
    """Return index pairs ``i < j < stops[i]`` whose Hamming distance is at most ``radius``.

    Each fingerprint probes the blocks in its candidate range. The 64 distances to a block are held
    in bit-sliced counters, one word per counter bit, and a carry-save adder consumes two planes per
    step. The counters are biased so that they overflow when a distance exceeds the radius, which
    deactivates that lane. Blocks with no active lanes are pruned.
    """
    fingerprints = fingerprints.astype("<u8")
    planes = to_bit_planes(fingerprints)
    probe_idx, block_idx, active_lanes = _build_probes(stops)
    counter_bits = max(1, radius.bit_length())
    bias = 2**counter_bits - 1 - radius
    counter = [
        np.full(len(probe_idx), _ALL_BITS_MASK * (bias >> bit & 1))
        for bit in range(counter_bits)
    ]

    for first_plane in range(0, 64, _PLANES_BETWEEN_CHECKS):
        probes = fingerprints[probe_idx]
        for plane in range(first_plane, first_plane + _PLANES_BETWEEN_CHECKS, 2):
            a, b = (
                planes[p, block_idx] ^ (probes >> p & 1) * _ALL_BITS_MASK
                for p in (plane, plane + 1)
            )
            partial_sum = a ^ b
            carry = (a & b) | (partial_sum & counter[0])
            counter[0] ^= partial_sum
            for bit in range(1, counter_bits):
                counter[bit], carry = counter[bit] ^ carry, counter[bit] & carry
            active_lanes &= ~carry
        active_idx = np.flatnonzero(active_lanes)
        probe_idx, block_idx, active_lanes, *counter = (
            column[active_idx]
            for column in (probe_idx, block_idx, active_lanes, *counter)
        )

    row, lane = np.nonzero(_unpack_bits(active_lanes))
    return probe_idx[row], 64 * block_idx[row] + lane


def _build_probes(stops: np.ndarray) -> tuple[np.ndarray, ...]:
    """Pair each index with every block in its candidate range and a mask of the in-range lanes."""
    query_idx = np.flatnonzero(stops > np.arange(len(stops)) + 1)
    first_block = (query_idx + 1) // 64
    block_counts = (stops[query_idx] - 1) // 64 - first_block + 1
    probe_idx = np.repeat(query_idx, block_counts)
    block_idx = concat_ranges(first_block, block_counts)
    skip_low = np.maximum(probe_idx + 1 - 64 * block_idx, 0).astype(np.uint64)
    skip_high = np.maximum(64 * (block_idx + 1) - stops[probe_idx], 0).astype(np.uint64)
    return (
        probe_idx,
        block_idx,
        (_ALL_BITS_MASK << skip_low) & (_ALL_BITS_MASK >> skip_high),
    )


def _unpack_bits(values: np.ndarray) -> np.ndarray:
    return np.unpackbits(values.view(np.uint8), bitorder="little").reshape(-1, 64)
