"""A tree over sets of shingles, and its traversal against itself for pairs of similar sets."""

from __future__ import annotations

import numpy as np

FANOUT = 8
WORDS = 64  # of 64 bits in a bitmap
PAIRS = 1 << 14  # node pairs compared at once


def least_overlap(a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """The shared shingles that sets of at least these sizes need: overlap / union >= percent / 100."""
    return -(-percent * (a + b) // (100 + percent))


class SignatureTree:
    """Nodes hold the OR of their sets' bitmaps, the range of their sizes and the most shingles that
    share a bit with another one of their set.

    Two sets share no more shingles than their nodes share bits, plus those hidden behind a shared bit.
    Sets are ordered by their smallest shingle, which similar sets mostly have in common, so that they
    lie in the same subtree.  Level 0 are the sets themselves.
    """

    def __init__(self, sets: list[np.ndarray]):
        self.order = sorted(range(len(sets)), key=lambda i: int(sets[i][0]))
        self.sets = [sets[i] for i in self.order]
        bits = np.zeros((len(sets), WORDS), np.uint64)
        for row, s in zip(bits, self.sets, strict=True):
            at = s.view(np.uint64) & np.uint64(64 * WORDS - 1)
            np.bitwise_or.at(row, (at >> np.uint64(6)).astype(np.intp), np.uint64(1) << (at & np.uint64(63)))
        size = np.asarray([len(s) for s in sets], np.int64)[self.order]
        hidden = size - np.bitwise_count(bits).sum(axis=1, dtype=np.int64)
        self.levels = [(bits, size, size, hidden)]
        while len(size) > 1:
            bits, low, high, hidden = self.levels[-1]
            at = np.arange(0, len(low), FANOUT)
            size = np.minimum.reduceat(low, at)
            self.levels.append((np.bitwise_or.reduceat(bits, at, axis=0), size, np.maximum.reduceat(high, at), np.maximum.reduceat(hidden, at)))

    def possible(self, level: int, i: np.ndarray, j: np.ndarray, percent: int) -> np.ndarray:
        """Whether nodes i and j may hold a pair of similar sets."""
        bits, low, high, hidden = self.levels[level]
        sizes = (100 * high[i] >= percent * low[j]) & (100 * high[j] >= percent * low[i])
        shared = np.bitwise_count(bits[i] & bits[j]).sum(axis=1, dtype=np.int64) + np.minimum(hidden[i], hidden[j])
        return sizes & (shared >= least_overlap(low[i], low[j], percent))


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """The exact test on two sorted sets."""
    if len(a) > len(b):
        a, b = b, a
    at = np.searchsorted(b, a)
    shared = int(np.count_nonzero(b[np.minimum(at, len(b) - 1)] == a))
    return 100 * shared >= percent * (len(a) + len(b) - shared)


def link(sets: list[np.ndarray], percent: int, groups: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Pairs of similar sets that connect all sets which any chain of similar pairs connects.

    ``sets`` are sorted and not empty.  Sets with equal numbers in ``groups`` count as connected already.
    Pairs within a connected group say nothing new and are left out, so a thousand near copies take
    about a thousand comparisons.
    """
    if len(sets) < 2:
        return []
    tree = SignatureTree(sets)
    group = np.arange(len(sets)) if groups is None else np.unique(groups, return_inverse=True)[1][tree.order]
    found: list[tuple[int, int]] = []
    top = len(tree.levels) - 1
    stack = [(top, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while stack:
        level, i, j = stack.pop()
        if len(i) > PAIRS:
            stack.append((level, i[PAIRS:], j[PAIRS:]))
            i, j = i[:PAIRS], j[:PAIRS]
        if level == 0:
            keep = (i != j) & (group[i] != group[j])
            i, j = i[keep], j[keep]
            keep = tree.possible(0, i, j, percent)
            i, j = i[keep], j[keep]
            while len(i):
                a, b = int(i[0]), int(j[0])
                i, j = i[1:], j[1:]
                if similar(tree.sets[a], tree.sets[b], percent):
                    found.append((tree.order[a], tree.order[b]))
                    group[group == group[b]] = group[a]
                    keep = group[i] != group[j]
                    i, j = i[keep], j[keep]
            continue
        width = FANOUT**level
        one = np.minimum.reduceat(group, np.arange(0, len(group), width))
        uniform = one == np.maximum.reduceat(group, np.arange(0, len(group), width))
        keep = ~(uniform[i] & uniform[j] & (one[i] == one[j])) & tree.possible(level, i, j, percent)
        child = np.arange(FANOUT)
        a = (i[keep, None, None] * FANOUT + child[None, :, None] + 0 * child[None, None, :]).ravel()
        b = (j[keep, None, None] * FANOUT + 0 * child[None, :, None] + child[None, None, :]).ravel()
        there = len(tree.levels[level - 1][1])
        inside = (a <= b) & (b < there) & (a < there)
        if inside.any():
            stack.append((level - 1, a[inside], b[inside]))
    return found
