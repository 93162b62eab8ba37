"""Pairs of similar sets found by walking a tree of bitmaps against itself."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from hirelens.llm.components import LocalComponents

#: Children of one tree node.
FANOUT = 8
#: Node pairs tested at a time, and set elements compared at a time.
PAIRS, ELEMENTS = 1 << 17, 1 << 22


class SignatureTree:
    """A tree over sets of 64-bit hashes for joins by Jaccard similarity.

    A leaf holds one set's bitmap and size. A node above holds the OR of its children's
    bitmaps, the range of their sizes and the most elements of one set that share a bit.
    Those give the largest overlap that any set below one node can have with any set below
    another; pairs of nodes that can't reach the similarity are left out with all below them.

    ``groups`` names for each set the group outside of which it has no partner.
    """

    def __init__(self, sets: Sequence[np.ndarray], groups: np.ndarray, percent: int):
        self.percent = percent
        sizes = np.array([len(s) for s in sets])
        self.order = np.lexsort(([int(s[0]) if len(s) else 0 for s in sets], sizes, groups))
        self.sets = [sets[i] for i in self.order]
        self.sizes = sizes[self.order]
        self.starts = np.concatenate([[0], np.cumsum(self.sizes)])
        flat = np.concatenate(self.sets) if self.sets else np.empty(0, dtype=np.uint64)
        self.elements = np.unique(flat, return_inverse=True)[1].astype(np.int64)
        width = 1 << int(np.clip(np.ceil(np.log2(2 * np.median(self.sizes) + 1)), 8, 13)) if len(sets) else 256
        bits = np.stack([self._bitmap(s, width) for s in self.sets]) if self.sets else np.empty((0, 4), np.uint64)
        excess = self.sizes - np.bitwise_count(bits).sum(axis=1, dtype=np.int64)
        ranks = np.unique(groups[self.order], return_inverse=True)[1]
        level = {"bits": bits, "excess": excess, "low": self.sizes, "high": self.sizes, "first": ranks, "last": ranks}
        self.levels = [level]
        joins = {"bits": np.bitwise_or, "excess": np.maximum, "low": np.minimum, "high": np.maximum, "first": np.minimum, "last": np.maximum}
        while len(level["low"]) > FANOUT:
            cuts = np.arange(0, len(level["low"]), FANOUT)
            level = {k: joins[k].reduceat(v, cuts, axis=0) for k, v in level.items()}
            self.levels.append(level)

    @staticmethod
    def _bitmap(hashes: np.ndarray, width: int) -> np.ndarray:
        bits = np.zeros(width, dtype=bool)
        bits[(hashes & np.uint64(width - 1)).astype(np.int64)] = True
        return np.packbits(bits).view(np.uint64)

    def _possible(self, depth: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether any two sets below nodes ``a[i]`` and ``b[i]`` can be similar enough."""
        t = self.levels[depth]
        common = np.bitwise_count(t["bits"][a] & t["bits"][b]).sum(axis=1, dtype=np.int64)
        most = common + np.minimum(t["excess"][a], t["excess"][b])
        most = np.minimum(most, np.minimum(t["high"][a], t["high"][b]))
        # 100 * overlap >= percent * union, where union = both sizes - overlap.
        near = (100 + self.percent) * most >= self.percent * (t["low"][a] + t["low"][b])
        return near & (t["first"][a] <= t["last"][b]) & (t["first"][b] <= t["last"][a])

    def similar(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether sets ``a[i]`` and ``b[i]`` (positions in tree order) are similar enough, exactly."""
        found = np.zeros(len(a), dtype=bool)
        totals = np.cumsum(self.sizes[a] + self.sizes[b])
        start = 0
        while start < len(a):
            before = totals[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(totals, before + ELEMENTS, side="right")))
            pair = np.tile(np.arange(stop - start), 2)
            node = np.concatenate([a[start:stop], b[start:stop]])
            sizes = self.sizes[node]
            at = np.repeat(self.starts[node] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            keys = np.sort(np.repeat(pair, sizes) * (len(self.elements) + 1) + self.elements[at])
            twice = keys[1:][keys[1:] == keys[:-1]] // (len(self.elements) + 1)
            overlap = np.bincount(twice, minlength=stop - start)
            union = self.sizes[a[start:stop]] + self.sizes[b[start:stop]] - overlap
            found[start:stop] = (100 * overlap >= self.percent * union) & (union > 0)
            start = stop
        return found

    def candidates(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of sets (tree order, each once) that no pair of nodes above them rules out."""
        top = len(self.levels) - 1
        n = len(self.levels[top]["low"])
        stack = [(top, *np.triu_indices(n, 0 if top else 1))]
        while stack:
            depth, a, b = stack.pop()
            if len(a) > PAIRS:
                stack.append((depth, a[PAIRS:], b[PAIRS:]))
                a, b = a[:PAIRS], b[:PAIRS]
            keep = self._possible(depth, a, b)
            a, b = a[keep], b[keep]
            if not len(a):
                continue
            if not depth:
                yield a, b
                continue
            below = len(self.levels[depth - 1]["low"])
            step = np.arange(FANOUT)
            left = np.repeat(a[:, None] * FANOUT + step, FANOUT, axis=1).ravel()
            right = np.tile(b[:, None] * FANOUT + step, FANOUT).ravel()
            inside = (left < below) & (right < below) & ((left < right) if depth == 1 else (left <= right))
            stack.append((depth - 1, left[inside], right[inside]))


def components(sets: Sequence[np.ndarray], groups: np.ndarray, percent: int, known: np.ndarray | None = None) -> np.ndarray:
    """For each set the position of another one in its component, the same for the whole component.

    Two sets are linked when their Jaccard similarity is ``percent`` or more, or when they have
    the same value in ``known``. Pairs already connected through others aren't compared, so a
    large group of near copies costs about one comparison for each member.
    """
    tree = SignatureTree(sets, groups, percent)
    local = LocalComponents(len(sets))

    def merge(a: np.ndarray, b: np.ndarray) -> None:
        apart = local.label[a] != local.label[b]
        a, b = a[apart], b[apart]
        for at in range(0, len(a), 4096):
            one, other = a[at : at + 4096], b[at : at + 4096]
            apart = local.label[one] != local.label[other]
            one, other = one[apart], other[apart]
            near = tree.similar(one, other)
            local.merge(one[near], other[near])

    if known is not None:
        same = np.argsort(known[tree.order], kind="stable")
        equal = np.diff(known[tree.order][same]) == 0
        local.merge(same[:-1][equal], same[1:][equal])
    # Sets with the same smallest element under some order of the elements are often near copies.
    filled = np.flatnonzero(tree.sizes)
    if len(filled) > 1:
        flat = np.concatenate([tree.sets[i] for i in filled])
        cuts = np.concatenate([[0], np.cumsum(tree.sizes[filled])[:-1]])
        for factor in (1, 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9):
            least = np.minimum.reduceat(flat * np.uint64(factor), cuts)
            by = np.argsort(least, kind="stable")
            equal = least[by][1:] == least[by][:-1]
            merge(filled[by[:-1][equal]], filled[by[1:][equal]])
    for a, b in tree.candidates():
        merge(a, b)
    result = np.empty(len(sets), dtype=np.int64)
    result[tree.order] = tree.order[local.label]
    return result
