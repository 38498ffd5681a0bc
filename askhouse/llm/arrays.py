"""Hashing and index arithmetic on numpy arrays."""

import numpy as np

_GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray, seed: np.ndarray | int = 0) -> np.ndarray:
    """Mix 64-bit values with the bijective SplitMix64 finalizer."""
    values = values.astype(np.uint64) + np.atleast_1d(seed).astype(
        np.uint64
    ) * np.uint64(_GOLDEN_GAMMA)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the 8-byte window at each offset as a little-endian integer, zero-padding the end."""
    return np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=(1,))


def mask_low_bytes(values: np.ndarray, num_bytes: np.ndarray | int) -> np.ndarray:
    """Keep at most ``num_bytes`` low-order bytes of each value from :func:`uint64_windows`."""
    return values & _LOW_BYTES[np.minimum(num_bytes, 8)]


class RollingHash:
    """Karp-Rabin hashes of sliding windows, each computed in O(1) regardless of window length."""

    def __init__(self, values: np.ndarray):
        powers = np.full(len(values), _GOLDEN_GAMMA, np.uint64).cumprod()
        self._inverses = np.full(
            len(values), pow(_GOLDEN_GAMMA, -1, 1 << 64), np.uint64
        ).cumprod()
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers, out=self._sums[1:])

    def windows(self, length: int) -> np.ndarray:
        sums = self._sums[length:] - self._sums[:-length]
        return sums * self._inverses[: len(sums)]


class HashIndex:
    """Binary search index over sorted, distinct hashes. A bitmap prefilter rejects most misses."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        self._bitmap = np.zeros(16 << len(keys).bit_length(), bool)
        self._bitmap[self._slots(keys)] = True

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return hashes.view(np.int64) & (len(self._bitmap) - 1)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the matching hashes and the indices of the keys they match."""
        candidates = np.flatnonzero(self._bitmap[self._slots(hashes)])
        key_indices = np.searchsorted(self.keys, hashes[candidates]).clip(
            max=len(self.keys) - 1
        )
        is_match = self.keys[key_indices] == hashes[candidates]
        return candidates[is_match], key_indices[is_match]


def run_heads(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row where any column differs from the previous row."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [values[1:] != values[:-1] for values in columns]
    )
    return is_run_start


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate values. Several times faster than ``np.unique`` on 64-bit hashes."""
    values = np.sort(values)
    return values[run_heads(values)]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of the maximal runs of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]
