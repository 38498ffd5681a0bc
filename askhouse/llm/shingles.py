"""Word shingle sets, MinHash signatures, and exact Jaccard comparison of small batches of sets."""

from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa

from askhouse.llm.arrays import RollingHash, mix64, run_heads, sorted_distinct
from askhouse.llm.batches import slice_bounds
from askhouse.llm.words import NON_BLANKS, Words

_SHINGLES_PER_BATCH = 2048


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of ``shingle_size`` words as sorted 64-bit hashes.

    Text is split on ASCII whitespace, and A-Z is lowercased. A text with fewer words yields a
    single shingle, and a text with no words yields none.
    """
    sets = []
    for rows in slice_bounds(texts):
        words = Words.of(texts[rows], NON_BLANKS)
        hashes = words.hashes()
        shingles = mix64(RollingHash(hashes).windows(shingle_size))
        for start, end in pairwise(words.offsets.tolist()):
            if end - start >= shingle_size:
                sets.append(sorted_distinct(shingles[start : end - shingle_size + 1]))
            else:
                sets.append(
                    mix64(RollingHash(hashes[start:end]).windows(max(1, end - start)))
                )
    return sets


def compute_minhash_signatures(sets: list[np.ndarray], num_perm: int) -> np.ndarray:
    """Return the low 16 bits of each set's minimum under each permutation, one row per set."""
    multipliers = mix64(np.arange(num_perm), 1).astype(np.uint32)[:, None] | np.uint32(
        1
    )
    signatures = np.full((len(sets), num_perm), np.iinfo(np.uint32).max, np.uint32)
    for signature, shingles in zip(signatures, sets):
        for start in range(0, len(shingles), _SHINGLES_PER_BATCH):
            values = shingles[start : start + _SHINGLES_PER_BATCH].astype(np.uint32)
            np.minimum(signature, (multipliers * values).min(axis=1), out=signature)
    return signatures.astype(np.uint16)


def find_similar_pairs(
    sets: list[np.ndarray], threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs of non-empty sets whose Jaccard similarity is at least ``threshold``.

    Shingles that occur in only one set are pruned, as are sets with too many such shingles. The
    remaining intersection sizes are the product of the incidence matrix and its transpose.
    """
    sizes = np.array([len(shingles) for shingles in sets])
    values = np.concatenate(sets)
    order = np.argsort(values)
    set_ids = np.repeat(np.arange(len(sets)), sizes)[order]
    is_first = run_heads(values[order])
    is_shared = ~(is_first & np.append(is_first[1:], True))
    num_shared = np.bincount(set_ids[is_shared], minlength=len(sets))
    can_match = num_shared * threshold.denominator >= sizes * threshold.numerator
    mask = is_shared & can_match[set_ids]
    rows = np.cumsum(can_match)[set_ids[mask]] - 1
    columns = np.cumsum(run_heads(values[order[mask]]))

    sizes = sizes[can_match]
    positions = np.flatnonzero(can_match)
    overlaps = np.zeros((len(sizes), len(sizes)), np.int64)
    batch_starts = np.flatnonzero(run_heads(columns // _SHINGLES_PER_BATCH)).tolist()
    for start, end in pairwise([*batch_starts, len(columns)]):
        incidence = np.zeros(
            (len(sizes), columns[end - 1] - columns[start] + 1), np.float32
        )
        incidence[rows[start:end], columns[start:end] - columns[start]] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    unions = sizes[:, None] + sizes - overlaps
    is_similar = overlaps * threshold.denominator >= unions * threshold.numerator
    left, right = np.nonzero(np.triu(is_similar, 1))
    return positions[left], positions[right]
