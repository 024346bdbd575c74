"""Find all runs (maximal repetitions) in an integer sequence with string synchronising sets (Kempa and Kociumaka, 2019).

At scale t, every window of t symbols is hashed. A window is *highly periodic* if it has a period of at most t/3. A
position is synchronising if, among the non-periodic windows starting within the next t positions, the minimum hash is
at either end. This depends only on the next 2t symbols, so synchronising positions repeat within a run, and any 3t - 1
symbols that are not highly periodic contain one. Scale t therefore finds periods 3t - 1 to 6t - 2 as distances between
synchronising positions with equal contexts, and scales 2, 4, 8, ... cover every period from 5 upwards.

Highly periodic regions have no synchronising positions. Those with periods below 5 are detected directly, and the rest
are runs already found at a smaller scale. Adjacent regions generate additional candidate periods. Hashes only generate
candidates: every run is verified against the symbols, so collisions affect performance but not correctness.
"""

from __future__ import annotations

from itertools import count
from typing import NamedTuple

import numpy as np

from closebook.llm.batches import concat_ranges

_INITIAL_SCALE = 2
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_EXCLUDED_HASH = np.uint32(0xFFFFFFFF)
_COMPARISON_BATCH_SIZE = 1 << 20


class Runs(NamedTuple):
    """Periodic intervals as parallel arrays of ``start`` (inclusive), ``stop`` (exclusive) and ``period``."""

    start: np.ndarray
    stop: np.ndarray
    period: np.ndarray

    @property
    def length(self) -> np.ndarray:
        return self.stop - self.start

    def at(self, indexer: np.ndarray | slice) -> Runs:
        """Return the runs selected by an index array, boolean mask or slice."""
        return Runs(*(values[indexer] for values in self))


def find_maximal_runs(symbols: np.ndarray, max_period: int) -> Runs:
    """Return every maximal interval at least twice as long as its smallest period, sorted by start and period.

    The last symbol must be a unique sentinel, and no run may have a period above ``max_period``.
    """
    runs = _deduplicate_runs(
        *(
            _find_runs_with_period(symbols, period)
            for period in range(1, _periods_for_scale(_INITIAL_SCALE).start)
        )
    )
    symbol_hashes = _mixed(symbols.astype(np.uint64))
    scale = _INITIAL_SCALE
    window_hashes = _double_window_hashes(symbol_hashes, 1)
    while _periods_for_scale(scale).start <= max_period:
        context_hashes = _double_window_hashes(window_hashes, scale)
        periodic_regions = runs.at((3 * runs.period <= scale) & (runs.length >= scale))
        positions = find_synchronising_positions(window_hashes, scale, periodic_regions)
        candidates = _extend_anchors(
            symbols,
            *_find_equal_context_pairs(
                positions, context_hashes[positions], _periods_for_scale(scale)
            ),
        )
        runs = _deduplicate_runs(
            runs,
            candidates,
            _find_cross_region_runs(
                symbols, periodic_regions, _periods_for_scale(scale)
            ),
        )
        scale, window_hashes = 2 * scale, context_hashes
    return runs


def find_synchronising_positions(
    window_hashes: np.ndarray, scale: int, periodic_regions: Runs
) -> np.ndarray:
    """Return the synchronising set, given the hashes of all windows of ``scale`` symbols and the periodic regions."""
    ranks = (window_hashes >> np.uint64(33)).astype(np.uint32)
    ranks[
        concat_ranges(periodic_regions.start, periodic_regions.length - scale + 1)
    ] = _EXCLUDED_HASH
    sliding_min, width = ranks, 1
    while width < scale:
        sliding_min = np.minimum(sliding_min[:-width], sliding_min[width:])
        width = 2 * width
    endpoint_min = np.minimum(ranks[:-scale], ranks[scale:])
    return np.flatnonzero(
        (endpoint_min <= sliding_min[:-1]) & (endpoint_min != _EXCLUDED_HASH)
    )


def _periods_for_scale(scale: int) -> range:
    return range(3 * scale - 1, 6 * scale - 1)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = values * _HASH_MULTIPLIER
    values ^= values >> np.uint64(29)
    return values


def _double_window_hashes(window_hashes: np.ndarray, width: int) -> np.ndarray:
    """Combine the hashes of adjacent windows into hashes of all windows of ``2 * width`` symbols."""
    return _mixed(window_hashes[:-width] * _HASH_MULTIPLIER + window_hashes[width:])


def _find_runs_with_period(symbols: np.ndarray, period: int) -> Runs:
    edges = np.flatnonzero(
        np.diff(symbols[:-period] == symbols[period:], prepend=False, append=False)
    )
    return Runs(edges[::2], edges[1::2] + period, np.full(len(edges) // 2, period))


def _find_equal_context_pairs(
    positions: np.ndarray, context_hashes: np.ndarray, periods: range
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions whose context hash recurs at a distance in ``periods``, along with those distances.

    Synchronising positions with equal contexts are more than a third of the scale apart, so each has few matches.
    """
    position_bits = np.uint64(32)
    keys = np.sort(
        context_hashes >> position_bits + np.uint64(1) << position_bits
        | positions.astype(np.uint64)
    ).astype(np.int64)
    active = np.flatnonzero(np.diff(keys) < periods.stop)
    pairs = []
    for offset in count(1):
        active = active[active + offset < len(keys)]
        distance = keys[active + offset] - keys[active]
        active = active[distance < periods.stop]
        distance = distance[distance < periods.stop]
        pairs.append(
            np.stack([keys[active] & 0xFFFFFFFF, distance])[
                :, distance >= periods.start
            ]
        )
        if not len(active):
            return tuple(np.concatenate(pairs, axis=1))


def _extend_anchors(
    symbols: np.ndarray, anchor: np.ndarray, period: np.ndarray
) -> Runs:
    """Extend each anchor to the maximal interval with its period. Anchors in the same interval share comparisons."""
    order = np.lexsort((anchor, period))
    anchor, period = anchor[order], period[order]
    gap_to_next = np.where(
        np.diff(period, append=0) == 0, np.diff(anchor, append=0), len(symbols)
    )
    forward_length = _common_extension_lengths(symbols, anchor, period, gap_to_next, 1)
    is_last = forward_length < gap_to_next
    is_first = np.roll(is_last, 1)
    first, period = anchor[is_first], period[is_first]
    return Runs(
        first - _common_extension_lengths(symbols, first - 1, period, first, -1),
        (anchor + forward_length)[is_last] + period,
        period,
    )


def _find_cross_region_runs(
    symbols: np.ndarray, periodic_regions: Runs, periods: range
) -> Runs:
    """Find runs whose first half lies in one highly periodic region and whose second half lies in the next."""
    long_regions = periodic_regions.at(periodic_regions.length >= periods.start)
    adjacent = np.flatnonzero(
        (long_regions.stop[:-1] >= long_regions.start[1:])
        & (long_regions.period[:-1] == long_regions.period[1:])
    )
    left_idx = np.repeat(adjacent, len(periods))
    period = np.tile(np.arange(periods.start, periods.stop), len(adjacent))
    left = long_regions.at(left_idx)
    right = long_regions.at(left_idx + 1)
    runs = Runs(
        np.maximum(left.start, right.start - period),
        np.minimum(left.stop + period, right.stop),
        period,
    )
    is_long_enough = runs.length >= 2 * period
    runs, region_period = runs.at(is_long_enough), left.period[is_long_enough]
    in_phase = (
        _common_extension_lengths(symbols, runs.start, runs.period, region_period, 1)
        == region_period
    )
    # A run that extends beyond the two regions contains synchronising positions and is found through those instead.
    extends_left, extends_right = (
        symbols[pos] == symbols[pos + runs.period]
        for pos in (runs.start - 1, runs.stop - runs.period)
    )
    return runs.at(in_phase & ~extends_left & ~extends_right)


def _common_extension_lengths(
    symbols: np.ndarray,
    start: np.ndarray,
    period: np.ndarray,
    limit: np.ndarray,
    step: int,
) -> np.ndarray:
    """Return the longest common extension of ``start`` and ``start + period`` in direction ``step``, up to ``limit``."""
    lengths = np.zeros(len(start), np.int64)
    active = np.flatnonzero(limit > 0)
    width = 2
    while len(active):
        width = max(1, min(2 * width, _COMPARISON_BATCH_SIZE // len(active)))
        offsets = lengths[active, None] + np.arange(width)
        positions = start[active, None] + step * offsets
        equal = symbols.take(positions, mode="clip") == symbols.take(
            positions + period[active, None], mode="clip"
        )
        equal &= offsets < limit[active, None]
        all_equal = equal.all(axis=1)
        lengths[active] += np.where(all_equal, width, equal.argmin(axis=1))
        active = active[all_equal]
    return lengths


def _deduplicate_runs(*parts: Runs) -> Runs:
    """Return the distinct intervals of at least two periods, each with its smallest period, sorted by start and period."""
    runs = Runs(*map(np.concatenate, zip(*parts)))
    runs = runs.at(runs.length >= 2 * runs.period)
    # Among runs with the same start, the longer run has the longer period, so sorting by stop also sorts by period.
    runs = runs.at(np.lexsort((runs.period, runs.stop, runs.start)))
    return runs.at(
        (np.diff(runs.start, prepend=-1) != 0) | (np.diff(runs.stop, prepend=-1) != 0)
    )
