"""A run-length Burrows-Wheeler transform (BWT) index for streaming matching statistics.

The index stores one entry per BWT run, with the suffix array sampled at both ends of each run
(Gagie, Navarro and Prezza, 2020). Patterns are scanned backwards. While the BWT symbol matches the
pattern, an LF step extends the match. On a mismatch, the search jumps to the better of the two
nearest runs of the pattern symbol, chosen by their suffix array samples (Boucher et al., 2021).

Strings belong to groups and match only within their group. All patterns advance together, one
symbol per step, so that each step is vectorized with NumPy.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from askhouse.llm.arrays import lengths_to_offsets, ranges, run_heads

# The alphabet is the 256 byte values plus two terminators, for indexed strings and for patterns.
_END_OF_STRING, _END_OF_PATTERN = 256, 257
_SYMBOL_BITS = 9
_ROW_BITS = 32
_LANES = 2048


class Strings(NamedTuple):
    """Slices of a byte buffer, sorted by group in ascending order."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    groups: np.ndarray

    def distinct(self) -> tuple[Strings, np.ndarray]:
        """Deduplicate within each group and return the unique strings and the inverse indices."""
        data, key_ids = memoryview(self.data), {}
        bounds = zip(self.groups.tolist(), self.starts.tolist(), self.lengths.tolist())
        keys = (
            (group, bytes(data[start : start + length]))
            for group, start, length in bounds
        )
        inverse = np.array([key_ids.setdefault(key, len(key_ids)) for key in keys])
        is_first = run_heads(np.maximum.accumulate(inverse))
        return Strings(self.data, *(values[is_first] for values in self[1:])), inverse

    def joined(self, terminator: int) -> np.ndarray:
        symbols = self.data[ranges(self.starts, self.lengths)].astype(np.uint16)
        return np.insert(symbols, np.cumsum(self.lengths), terminator)


class RunIndex:
    """An index of non-empty :class:`Strings` for matches of up to ``max_length`` bytes."""

    def __init__(self, strings: Strings, max_length: int):
        strings, _ = strings.distinct()
        text = strings.joined(_END_OF_STRING)
        groups = np.repeat(strings.groups.astype(np.int64), strings.lengths + 1)
        suffixes = _sort_suffixes(text, groups, max_length)
        bwt = text[suffixes - 1]

        self.max_length = max_length
        self._text = _windows(text, max_length)
        self._run_starts = np.flatnonzero(run_heads(groups, bwt))
        self._run_groups = groups[self._run_starts]
        self._run_symbols = bwt[self._run_starts]
        self._run_ends = np.append(self._run_starts[1:], len(text))

        # The remaining tables sort runs by group, symbol and row, which is the LF-mapped order.
        keys = _key(self._run_groups, self._run_symbols) << _ROW_BITS | self._run_starts
        order = np.argsort(keys)
        starts = self._run_starts[order]
        ends = self._run_ends[order]
        self._keys = keys[order]
        self._first_samples = suffixes[starts]
        self._last_samples = suffixes[ends - 1]
        self._targets = lengths_to_offsets(ends - starts)
        self._shifts = np.empty_like(order)
        self._shifts[order] = self._targets[:-1] - starts
        # Precompute the run that each run's first row maps to, avoiding most binary searches.
        self._target_runs = self._run_of(self._targets)
        self._next_runs = np.empty_like(order)
        self._next_runs[order] = self._target_runs[:-1]

    @property
    def num_runs(self) -> int:
        return len(self._run_starts)

    def matching_statistics(self, patterns: Strings) -> np.ndarray:
        """Return the longest match length starting at each pattern byte, up to ``max_length``."""
        patterns, inverse = patterns.distinct()
        symbols = patterns.joined(_END_OF_PATTERN)
        windows = _windows(symbols, self.max_length)
        positions, steps, groups = self._lanes(patterns)
        runs = np.searchsorted(self._run_groups, groups).clip(max=self.num_runs - 1)
        valid = self._run_groups[runs] == groups
        positions = positions[valid]
        steps = steps[valid]
        groups = groups[valid]
        runs = runs[valid]
        rows = self._run_starts[runs]
        lengths = np.zeros(len(steps), np.int64)

        statistics = np.zeros(len(symbols), np.min_scalar_type(self.max_length))
        for num_active in np.searchsorted(-steps, -np.arange(steps.max(initial=0))):
            positions = positions[:num_active] - 1
            rows = rows[:num_active]
            runs = runs[:num_active]
            lengths = np.minimum(lengths[:num_active] + 1, self.max_length)
            misses = np.flatnonzero(self._run_symbols[runs] != symbols[positions])
            matches = self._reposition(
                rows[misses], groups[misses], windows[positions[misses]]
            )
            rows = rows + self._shifts[runs]
            runs = self._next_runs[runs]
            rows[misses], runs[misses], lengths[misses] = matches
            past_run_end = np.flatnonzero(rows >= self._run_ends[runs])
            runs[past_run_end] = self._run_of(rows[past_run_end])
            statistics[positions] = lengths
        starts = lengths_to_offsets(patterns.lengths + 1)
        return statistics[ranges(starts[inverse], patterns.lengths[inverse])]

    def _run_of(self, rows: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._run_starts, rows, side="right") - 1

    def _lanes(self, patterns: Strings) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Split the patterns into overlapping segments (lanes) for vectorized scanning.

        Return their end offsets, lengths and groups, longest first. Where two lanes overlap, the
        later one has scanned more of the pattern and overwrites the earlier one's results.
        """
        stride = max(self.max_length, patterns.lengths.sum() // _LANES)
        counts = (patterns.lengths - self.max_length).clip(min=0) // stride + 1
        pattern_ids = np.repeat(np.arange(len(counts)), counts)
        offsets = stride * ranges(0, counts)
        steps = np.minimum(
            patterns.lengths[pattern_ids] - offsets, stride + self.max_length - 1
        )
        ends = lengths_to_offsets(patterns.lengths + 1)[pattern_ids] + offsets + steps
        order = np.argsort(-steps, kind="stable")
        return (
            ends[order],
            steps[order],
            patterns.groups[pattern_ids[order]].astype(np.int64),
        )

    def _reposition(
        self, rows: np.ndarray, groups: np.ndarray, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the best match (row, run, length) for windows whose first symbol mismatched."""
        keys = _key(groups, windows[:, 0])
        successors = np.searchsorted(self._keys, keys << _ROW_BITS | rows)

        def compute_match_lengths(runs: np.ndarray, samples: np.ndarray) -> np.ndarray:
            in_bounds = (0 <= runs) & (runs < self.num_runs)
            runs = np.where(in_bounds, runs, 0)
            differs = self._text[samples[runs] - 1] != windows
            first_diff = differs.argmax(axis=1)
            lengths = np.where(
                (first_diff == 0) & ~differs[:, 0], self.max_length, first_diff
            )
            return lengths * (in_bounds & (self._keys[runs] >> _ROW_BITS == keys))

        prev_lengths = compute_match_lengths(successors - 1, self._last_samples)
        next_lengths = compute_match_lengths(successors, self._first_samples)
        lengths = np.maximum(prev_lengths, next_lengths)
        rows = np.where(
            lengths > 0, self._targets[successors] - (prev_lengths > next_lengths), rows
        )
        runs = np.where(lengths > 0, self._target_runs[successors], 0)
        return rows, runs - (rows < self._run_starts[runs]), lengths


def _key(groups: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    return groups << _SYMBOL_BITS | symbols


def _windows(symbols: np.ndarray, length: int) -> np.ndarray:
    return sliding_window_view(np.pad(symbols, (0, length - 1), "edge"), length)


def _sort_suffixes(text: np.ndarray, groups: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffixes by group and at least their first ``depth`` symbols, using prefix doubling.

    For matches of up to ``depth`` symbols, an LF step only needs to preserve order to that depth.
    """
    size, prefix_length = len(text), 4
    padded = np.pad(text, (0, prefix_length))
    keys = groups
    for shift in range(prefix_length):
        keys = _key(keys, padded[shift : shift + size])
    suffixes = np.arange(size)
    tied = np.arange(size)
    ranks = np.zeros(size + depth, np.int64)
    while True:
        order = np.argsort(keys)
        suffixes[tied] = suffixes[tied[order]]
        if prefix_length >= depth:
            return suffixes
        is_run_start = run_heads(keys[order])
        ranks[suffixes[tied]] = np.maximum.accumulate(np.where(is_run_start, tied, 0))
        tied = tied[~(is_run_start & np.roll(is_run_start, -1))]
        keys = (
            ranks[suffixes[tied]] << _ROW_BITS | ranks[suffixes[tied] + prefix_length]
        )
        prefix_length *= 2
