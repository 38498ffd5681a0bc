"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993)."""

from bisect import bisect_left
from collections import defaultdict, deque
from typing import NamedTuple

import numpy as np

from askhouse.llm.arrays import RollingHash, lengths_to_offsets


class Tile(NamedTuple):
    item_start: int
    doc_start: int
    length: int


class _TokenSequence:
    """A token sequence that tracks which tokens are already covered by tiles."""

    def __init__(self, tokens: np.ndarray):
        self.tokens = tokens
        self.marked = np.zeros(len(tokens), bool)
        self._hash = RollingHash(tokens)

    def free_windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and hashes of windows with no marked tokens."""
        marked_prefix_sums = lengths_to_offsets(self.marked)
        starts = np.flatnonzero(
            marked_prefix_sums[length:] == marked_prefix_sums[:-length]
        )
        return starts, self._hash.windows(length)[starts]


def find_greedy_tiles(
    item_tokens: np.ndarray, doc_tokens: np.ndarray, min_match: int
) -> list[Tile]:
    """Repeatedly mark the longest common run of unmarked tokens, down to ``min_match`` tokens.

    Ties in length are broken by earliest position in the item, then in the document. Tiles never
    overlap in either sequence and need not appear in the same order in both.
    """
    item = _TokenSequence(item_tokens)
    doc = _TokenSequence(doc_tokens)
    tiles = []
    lengths = range(min(len(item_tokens), len(doc_tokens)), min_match - 1, -1)

    def has_match(length: int) -> bool:
        return len(_find_shared_windows(item, doc, length)[0]) > 0

    while (longest_index := bisect_left(lengths, True, key=has_match)) < len(lengths):
        tiles += _mark_tiles(item, doc, lengths[longest_index])
        num_unmarked = np.count_nonzero(~item.marked)
        lengths = range(
            min(lengths[longest_index] - 1, num_unmarked), min_match - 1, -1
        )
    return tiles


def _find_shared_windows(
    item: _TokenSequence, doc: _TokenSequence, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return starts and hashes of unmarked document windows that share a hash with an unmarked item window."""
    item_hashes = np.sort(item.free_windows(length)[1])
    starts, hashes = doc.free_windows(length)
    is_shared = np.searchsorted(item_hashes, hashes, "right") > np.searchsorted(
        item_hashes, hashes
    )
    return starts[is_shared], hashes[is_shared]


def _mark_tiles(item: _TokenSequence, doc: _TokenSequence, length: int) -> list[Tile]:
    doc_starts_by_hash = defaultdict(deque)
    for start, window_hash in zip(
        *(column.tolist() for column in _find_shared_windows(item, doc, length))
    ):
        doc_starts_by_hash[window_hash].append(start)

    tiles = []
    for start, window_hash in zip(
        *(column.tolist() for column in item.free_windows(length))
    ):
        item_span = slice(start, start + length)
        while doc_starts_by_hash[window_hash] and not item.marked[item_span].any():
            doc_start = doc_starts_by_hash[window_hash].popleft()
            doc_span = slice(doc_start, doc_start + length)
            if not doc.marked[doc_span].any() and np.array_equal(
                item.tokens[item_span], doc.tokens[doc_span]
            ):
                item.marked[item_span] = doc.marked[doc_span] = True
                tiles.append(Tile(start, doc_start, length))
    return tiles
