"""Jaccard links within one batch of sets, found by a dual traversal of a signature tree."""

from __future__ import annotations

import numpy as np

FANOUT = 8
PAIRS = 1 << 16


class Forest:
    """Disjoint sets of the members of a batch."""

    def __init__(self, labels: np.ndarray):
        _, self.parent = np.unique(labels, return_inverse=True)
        first = np.full(len(labels), -1)
        for i, label in enumerate(self.parent):
            first[label] = i if first[label] < 0 else first[label]
        self.parent = first[self.parent]

    def root(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = self.parent[self.parent[i]]
            i = self.parent[i]
        return i

    def join(self, i: int, j: int) -> None:
        i, j = sorted((self.root(i), self.root(j)))
        self.parent[j] = i

    def roots(self) -> np.ndarray:
        while not np.array_equal(up := self.parent[self.parent], self.parent):
            self.parent = up
        return self.parent


class SignatureTree:
    """Sets as leaves; a node ORs the bitmaps of what lies below it and knows its range of sizes.

    An element sets one bit.  Of two sets x and y at most
    popcount(bits(x) & bits(y)) + min(spare(x), spare(y)) elements agree, where spare
    is the set's size less its bits.  For nodes the same holds with the ORed bitmaps and
    the largest spares, so a pair of nodes whose bound is below the least overlap that
    the threshold asks of its sizes holds no linked pair.
    """

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        width = 1 << int(np.clip(np.ceil(np.log2(2 * np.percentile(self.sizes, 90) + 1)), 9, 15))
        bits = np.zeros((len(sets), width // 64), np.uint64)
        for row, s in zip(bits, sets, strict=True):
            at = s & np.uint64(width - 1)
            np.bitwise_or.at(row, (at >> np.uint64(6)).astype(int), np.uint64(1) << (at & np.uint64(63)))
        spare = self.sizes - np.bitwise_count(bits).sum(1)
        self.levels = [(bits, self.sizes, self.sizes, spare)]
        while len(self.levels[-1][0]) > 1:
            bits, least, most, spare = self.levels[-1]
            cuts = np.arange(0, len(bits), FANOUT)
            self.levels.append((np.bitwise_or.reduceat(bits, cuts), np.minimum.reduceat(least, cuts), np.maximum.reduceat(most, cuts), np.maximum.reduceat(spare, cuts)))

    def possible(self, level: int, a: np.ndarray, b: np.ndarray, share: float) -> np.ndarray:
        """Whether nodes a[i] and b[i] may hold sets whose Jaccard similarity is `share` or more."""
        bits, least, most, spare = self.levels[level]
        out = (most[a] >= share * least[b] - 1e-9) & (most[b] >= share * least[a] - 1e-9)
        at = np.flatnonzero(out)
        step = max(1, PAIRS * 16 // bits.shape[1])
        for i in range(0, len(at), step):
            k = at[i : i + step]
            overlap = np.bitwise_count(bits[a[k]] & bits[b[k]]).sum(1, dtype=np.int64) + np.minimum(spare[a[k]], spare[b[k]])
            out[k] = overlap * (1 + share) >= share * (least[a[k]] + least[b[k]]) - 1e-6
        return out

    def pairs(self, share: float):
        """Arrays (a, b), a < b, of leaves that the bounds cannot tell apart."""
        stack = [(len(self.levels) - 1, np.zeros(1, int), np.zeros(1, int))]
        while stack:
            level, a, b = stack.pop()
            stay = self.possible(level, a, b, share)
            a, b = a[stay], b[stay]
            if not level:
                yield a[a < b], b[a < b]
            elif len(a):
                n = len(self.levels[level - 1][0])
                child = np.arange(FANOUT)
                x = np.repeat(a * FANOUT, FANOUT * FANOUT).reshape(-1, FANOUT, FANOUT) + child[:, None]
                y = np.repeat(b * FANOUT, FANOUT * FANOUT).reshape(-1, FANOUT, FANOUT) + child
                x, y = x.ravel(), y.ravel()
                stay = (x <= y) & (y < n)
                x, y = x[stay], y[stay]
                stack += [(level - 1, x[i : i + PAIRS], y[i : i + PAIRS]) for i in range(0, len(x), PAIRS)]


def linked(sets: list[np.ndarray], labels: np.ndarray, percent: int) -> np.ndarray:
    """For each set, the position of the first one it is linked with, directly or through others.

    Sets are sorted arrays of distinct 64-bit values and link when 100 * intersection
    >= percent * union.  Sets that share a label count as linked already; pairs that
    are already linked are not compared again, so a dense group costs about one
    comparison a member.
    """
    order = np.lexsort((np.array([len(s) for s in sets]), np.array([s[0] for s in sets], np.uint64)))
    sets = [sets[i] for i in order]
    forest = Forest(np.asarray(labels)[order])
    for a, b in SignatureTree(sets).pairs(percent / 100):
        rank = np.lexsort((b, a))
        a, b = a[rank], b[rank]
        cuts = np.flatnonzero(np.concatenate([[True], a[1:] != a[:-1]])) if len(a) else []
        for group in np.split(np.arange(len(a)), cuts[1:]) if len(a) else []:
            i, roots = a[group[0]], forest.roots()
            for j in b[group][roots[b[group]] != roots[a[group[0]]]]:
                if forest.root(i) != forest.root(j):
                    x, y = sets[i], sets[j]
                    both = np.concatenate([x, y])
                    both.sort()
                    same = int((both[1:] == both[:-1]).sum())
                    if 100 * same >= percent * (len(both) - same):
                        forest.join(i, j)
    out = np.empty(len(sets), int)
    roots = forest.roots()
    first = np.full(len(sets), len(sets))
    np.minimum.at(first, roots, order)
    out[order] = first[roots]
    return out
