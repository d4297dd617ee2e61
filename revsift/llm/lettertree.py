"""A k-d tree over the letter counts of words.

A word's point says how often each letter stands in it.  One replaced letter
moves the point by one down and one up, one inserted letter by one up, so near
words have near points.  A search passes over every box of points that lies too
far away.
"""

from __future__ import annotations

import numpy as np

N_LETTERS = 27  # a to z, and one for all others
FAR = np.iinfo(np.int32).max // 2


def code_points(words: list[str], length: int) -> np.ndarray:
    """One row of code points for each of ``words``, which all have ``length``."""
    return np.array(words, f"<U{length}").view(np.uint32).reshape(len(words), length)


def letter_counts(codes: np.ndarray) -> np.ndarray:
    """The points of the words in the rows of ``codes``."""
    letter = codes.astype(np.int64) - ord("a")
    letter[(letter < 0) | (letter >= N_LETTERS - 1)] = N_LETTERS - 1
    letter += np.arange(len(codes))[:, None] * N_LETTERS
    return np.bincount(letter.ravel(), minlength=len(codes) * N_LETTERS).reshape(-1, N_LETTERS).astype(np.int32)


class LetterTree:
    """Points in boxes of up to ``leaf_size``, halved along the letter in which they differ most.

    With ``whole_space`` the leaves' boxes leave no gaps, so every point, also a
    new one, lies in exactly one.  Else boxes are as small as their points allow.
    """

    def __init__(self, points: np.ndarray, leaf_size: int, whole_space: bool = False):
        self.leaves: list[np.ndarray] = []  # the indices of each leaf's points
        self._boxes: list[tuple[np.ndarray, np.ndarray]] = []
        self._children: list[tuple[int, int] | None] = []
        self._leaf_of: list[int] = []
        lowest, highest = np.full(N_LETTERS, -FAR, np.int32), np.full(N_LETTERS, FAR, np.int32)
        open_nodes = [(self._add(lowest, highest), np.arange(len(points)))]
        while open_nodes:
            node, members = open_nodes.pop()
            own = points[members]
            if not whole_space and len(own):
                self._boxes[node] = own.min(0), own.max(0)
            letter = int(np.argmax(own.var(0))) if len(own) > leaf_size else 0
            if len(own) <= leaf_size or own[:, letter].min() == own[:, letter].max():
                self._leaf_of[node] = len(self.leaves)
                self.leaves.append(members)
                continue
            values = own[:, letter]
            cut = min(int(np.median(values)), int(values.max()) - 1)  # the last value of the lower half
            low, high = self._boxes[node]
            below, above = high.copy(), low.copy()
            below[letter], above[letter] = cut, cut + 1
            self._children[node] = self._add(low, below), self._add(above, high)
            open_nodes += [(self._children[node][0], members[values <= cut]), (self._children[node][1], members[values > cut])]

    def _add(self, low: np.ndarray, high: np.ndarray) -> int:
        self._boxes.append((low, high))
        self._children.append(None)
        self._leaf_of.append(-1)
        return len(self._boxes) - 1

    def reach(self, points: np.ndarray, more: int, less: int) -> tuple[np.ndarray, np.ndarray]:
        """``(point, leaf)`` for all leaves within ``more`` letters added and ``less`` taken away."""
        found = [(np.empty(0, np.int64), np.empty(0, np.int64))]
        open_nodes = [(0, np.arange(len(points)))]
        while open_nodes:
            node, asked = open_nodes.pop()
            low, high = self._boxes[node]
            own = points[asked]
            near = (np.maximum(low - own, 0).sum(1) <= more) & (np.maximum(own - high, 0).sum(1) <= less)
            asked = asked[near]
            if not len(asked):
                continue
            if self._children[node]:
                open_nodes += [(child, asked) for child in self._children[node]]
            else:
                found.append((asked, np.full(len(asked), self._leaf_of[node])))
        return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def within_one_edit(shorter: np.ndarray, longer: np.ndarray) -> np.ndarray:
    """Row by row, whether one letter put in or replaced turns ``shorter`` into ``longer``."""
    length = shorter.shape[1]
    if longer.shape[1] == length:
        return (shorter != longer).sum(1) == 1
    same_start = np.logical_and.accumulate(shorter == longer[:, :length], axis=1).sum(1)
    same_end = np.logical_and.accumulate((shorter == longer[:, 1:])[:, ::-1], axis=1).sum(1)
    return same_start + same_end >= length


class NearWords:
    """Words of one length, to be searched for those one edit away from others."""

    def __init__(self, words: list[str], length: int, leaf_size: int = 64):
        self.words = words
        self._codes = code_points(words, length)
        self._points = letter_counts(self._codes)
        self._tree = LetterTree(self._points, leaf_size)

    def search(self, words: list[str], length: int) -> tuple[np.ndarray, np.ndarray]:
        """``(index in words, index in self.words)`` of every pair one edit apart.

        ``length`` is that of ``words``: one less than that of the searched ones, or equal.
        """
        codes = code_points(words, length)
        points = letter_counts(codes)
        less = 1 if length == self._codes.shape[1] else 0
        asked, leaves = self._tree.reach(points, 1, less)
        order = np.argsort(leaves, kind="stable")
        asked, leaves = asked[order], leaves[order]
        cuts = np.searchsorted(leaves, np.arange(len(self._tree.leaves) + 1))
        found = [(np.empty(0, np.int64), np.empty(0, np.int64))]
        for leaf, members in enumerate(self._tree.leaves):
            for at in range(cuts[leaf], cuts[leaf + 1], max(1, 100_000 // max(len(members), 1))):
                some = asked[at:min(cuts[leaf + 1], at + max(1, 100_000 // max(len(members), 1)))]
                moved = self._points[members][None] - points[some][:, None]
                i, j = np.nonzero((np.maximum(moved, 0).sum(2) <= 1) & (np.maximum(-moved, 0).sum(2) <= less))
                i, j = some[i], members[j]
                right = within_one_edit(codes[i], self._codes[j])
                found.append((i[right], j[right]))
        return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])
