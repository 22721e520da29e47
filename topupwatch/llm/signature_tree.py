"""Jaccard similarity join of one tile (two blocks of sets) by dual traversal of signature trees.

Each leaf is a set's bitmap, with one bit per token that could contribute to an overlap in this
tile. Each internal node stores the bitwise OR of its descendants' bitmaps and their minimum and
maximum set sizes. These give an upper bound on the similarity of any two sets under a node pair, so
pairs that can't reach the threshold are pruned with their subtrees. For leaves, the bound is exact.
"""

from __future__ import annotations

from fractions import Fraction
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from topupwatch.llm.tasks import list_lengths

FANOUT = 4
_WORDS_PER_STEP = 1 << 18


class TreeLevel(NamedTuple):
    """The nodes at one tree depth. Node ``n`` has up to ``FANOUT`` children from ``n * FANOUT``."""

    bitmaps: np.ndarray
    least_sizes: np.ndarray
    greatest_sizes: np.ndarray

    def parents(self) -> Self:
        """Build the parent level."""
        starts = np.arange(0, len(self.bitmaps), FANOUT)
        return TreeLevel(
            np.bitwise_or.reduceat(self.bitmaps, starts),
            np.minimum.reduceat(self.least_sizes, starts),
            np.maximum.reduceat(self.greatest_sizes, starts),
        )


class JoinResult(NamedTuple):
    """The set indices and overlaps of similar pairs, and the number of node pairs examined."""

    left: np.ndarray
    right: np.ndarray
    overlaps: np.ndarray
    n_examined: int


def join_sets(
    sets: pa.ListArray, is_right: np.ndarray | None, threshold: Fraction
) -> JoinResult:
    """Return the left-right pairs whose Jaccard similarity is at least ``threshold``.

    If ``is_right`` is ``None``, perform a self-join and return each pair once.
    """
    leaves, order = _build_leaves(sets, is_right)
    is_self_join = is_right is None
    left, right = (
        (order, order)
        if is_self_join
        else (order[~is_right[order]], order[is_right[order]])
    )
    levels = [
        tuple(TreeLevel(*(values[side] for values in leaves)) for side in (left, right))
    ]
    while max(len(level.bitmaps) for level in levels[-1]) > 1:
        levels.append(tuple(level.parents() for level in levels[-1]))

    left_idx = right_idx = np.zeros(1, np.int64)
    n_examined = 0
    for depth, (left_level, right_level) in enumerate(reversed(levels)):
        if depth:
            left_child, right_child = np.divmod(np.arange(FANOUT**2), FANOUT)
            left_idx = (left_idx[:, None] * FANOUT + left_child).ravel()
            right_idx = (right_idx[:, None] * FANOUT + right_child).ravel()
        is_valid = (left_idx < len(left_level.bitmaps)) & (
            right_idx < len(right_level.bitmaps)
        )
        is_valid &= left_idx <= right_idx if is_self_join else True
        left_idx = left_idx[is_valid]
        right_idx = right_idx[is_valid]
        n_examined += len(left_idx)
        overlaps, unions = _overlap_and_union_bounds(
            left_level, left_idx, right_level, right_idx
        )
        is_candidate = overlaps * threshold.denominator >= unions * threshold.numerator
        left_idx = left_idx[is_candidate]
        right_idx = right_idx[is_candidate]
        overlaps = overlaps[is_candidate]
    is_distinct = left[left_idx] != right[right_idx]
    return JoinResult(
        left[left_idx][is_distinct],
        right[right_idx][is_distinct],
        overlaps[is_distinct],
        n_examined,
    )


def connected_component_roots(
    n_sets: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the lowest index in each set's connected component, given ``(left, right)`` edges."""
    roots = np.arange(n_sets)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        roots_differ = roots[left] != roots[right]
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
    return roots


def _build_leaves(
    sets: pa.ListArray, is_right: np.ndarray | None
) -> tuple[TreeLevel, np.ndarray]:
    """Build one leaf per set, and a sort order that tends to cluster similar sets."""
    sizes = list_lengths(sets)
    set_ids = np.repeat(np.arange(len(sets)), sizes)
    tokens = np.unique(sets.flatten().to_numpy(), return_inverse=True)[1]
    doc_freq = np.bincount(tokens)
    if is_right is None:
        is_shared = doc_freq > 1
    else:
        right_doc_freq = np.bincount(tokens[is_right[set_ids]], minlength=len(doc_freq))
        is_shared = (right_doc_freq > 0) & (right_doc_freq < doc_freq)
    set_ids = set_ids[is_shared[tokens]]
    tokens = tokens[is_shared[tokens]]
    bits = (np.cumsum(is_shared) - 1)[tokens]

    n_words = int(is_shared.sum()) // 64 + 1
    bitmaps = np.zeros(len(sets) * n_words, np.uint64)
    np.add.at(
        bitmaps, set_ids * n_words + (bits >> 6), 1 << (bits & 63).astype(np.uint64)
    )
    # Tokens are hashes, so a set's minimum is a MinHash. Skip tokens found in most sets, since they
    # don't discriminate between them.
    is_selective = 2 * doc_freq[tokens] <= len(sets)
    min_bits = np.full(len(sets), 64 * n_words)
    np.minimum.at(min_bits, set_ids[is_selective], bits[is_selective])
    return TreeLevel(bitmaps.reshape(-1, n_words), sizes, sizes), np.lexsort(
        (sizes, min_bits)
    )


def _overlap_and_union_bounds(
    left: TreeLevel, left_idx: np.ndarray, right: TreeLevel, right_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node pair's upper bound on overlap and the minimum union size at that overlap."""
    overlaps = np.minimum(
        left.greatest_sizes[left_idx], right.greatest_sizes[right_idx]
    )
    batch_size = max(1, _WORDS_PER_STEP // left.bitmaps.shape[1])
    for start in range(0, len(left_idx), batch_size):
        batch = slice(start, start + batch_size)
        popcounts = np.bitwise_count(
            left.bitmaps[left_idx[batch]] & right.bitmaps[right_idx[batch]]
        )
        overlaps[batch] = np.minimum(
            overlaps[batch], popcounts.sum(axis=1, dtype=np.int64)
        )
    sizes = np.maximum(left.least_sizes[left_idx], overlaps) + np.maximum(
        right.least_sizes[right_idx], overlaps
    )
    return overlaps, sizes - overlaps
